-- Runs of uncovered hours between two covered hours of an airport.
-- Uses: weather_readings
WITH covered AS (
    SELECT DISTINCT airport_code, fl_date + to_hours(dep_hour) AS time
    FROM weather_readings
    WHERE coalesce(temperature, precipitation, windspeed, cloudcover, weathercode) IS NOT NULL
),
neighbours AS (
    SELECT *, lag(time) OVER (PARTITION BY airport_code ORDER BY time) AS earlier FROM covered
)
SELECT
    airport_code,
    earlier + INTERVAL 1 HOUR AS gap_start,
    time - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', earlier, time) - 1 AS missing_hours
FROM neighbours
WHERE missing_hours > 0
