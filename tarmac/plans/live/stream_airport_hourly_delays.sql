-- Departures and delays per airport and scheduled hour.
-- Uses: clean_flights
SELECT
    origin,
    fl_date + to_hours(dep_hour) AS window_start,
    count(*) AS total_flights,
    sum(is_delayed)::BIGINT AS delayed_flights,
    avg(dep_delay) AS avg_delay,
    max(dep_delay) AS max_delay
FROM clean_flights
WHERE dep_hour BETWEEN 0 AND 24
GROUP BY origin, window_start
