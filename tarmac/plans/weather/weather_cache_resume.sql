-- The cached readings, and those of every accepted answer for a pending airport.
-- Uses: weather_readings, weather_fetch_plan, weather_fetch, weather_json_flatten
SELECT * FROM weather_readings
UNION ALL
SELECT * EXCLUDE (response_id, hour_index)
FROM weather_json_flatten
WHERE response_id IN (SELECT response_id FROM weather_fetch)
    AND airport_code IN (SELECT airport_code FROM weather_fetch_plan WHERE is_pending = 1)
