-- Punctuality by the strength of rain and of wind.
-- Uses: flight_weather
WITH binned AS (
    SELECT
        is_delayed, delay_minutes,
        round_even(precipitation * 1e6, 0) / 1e6 AS rain,
        unnest(['Precipitation', 'Wind Speed']) AS weather_type,
        unnest([
            CASE
                WHEN rain <= -0.01 THEN NULL WHEN rain <= 0 THEN 'None' WHEN rain <= 0.1 THEN 'Trace'
                WHEN rain <= 0.5 THEN 'Light' WHEN rain <= 1 THEN 'Moderate' WHEN rain <= 999 THEN 'Heavy'
            END,
            CASE
                WHEN windspeed <= -1 THEN NULL WHEN windspeed <= 10 THEN 'Calm (<10mph)'
                WHEN windspeed <= 20 THEN 'Breezy (10-20mph)' WHEN windspeed <= 30 THEN 'Windy (20-30mph)'
                WHEN windspeed <= 999 THEN 'Very Windy (30+mph)'
            END
        ]) AS weather_category
    FROM study_flights JOIN flight_weather USING (row_id)
    WHERE weathercode > 0
)
SELECT
    weather_category,
    count(*) AS total_flights,
    sum(is_delayed)::BIGINT AS delayed_flights,
    round_even(avg(delay_minutes) * 100, 0) / 100 AS avg_delay_mins,
    delayed_flights / total_flights AS delay_rate,
    weather_type
FROM binned
WHERE weather_category IS NOT NULL
GROUP BY weather_type, weather_category
