-- Per origin, punctuality in severe and in calm weather.
-- Uses: flight_weather
SELECT
    origin,
    count(*) FILTER (is_severe_weather = 1) AS severe_flights,
    count(*) FILTER (is_severe_weather = 0) AS calm_flights,
    avg(is_delayed) FILTER (is_severe_weather = 1) AS severe_rate,
    avg(is_delayed) FILTER (is_severe_weather = 0) AS calm_rate,
    avg(delay_minutes) FILTER (is_severe_weather = 1) AS severe_avg_minutes,
    avg(delay_minutes) FILTER (is_severe_weather = 0) AS calm_avg_minutes,
    severe_rate / nullif(calm_rate, 0) AS lift
FROM study_flights JOIN flight_weather USING (row_id)
WHERE has_weather = 1
GROUP BY origin
