-- Each pending airport with its requests, failures and new readings.
-- Uses: weather_fetch_plan, weather_fetch
SELECT
    airport_code,
    count(outcome) AS requests,
    count(*) FILTER (outcome = 'failed') AS failed_requests,
    coalesce(sum(hour_count), 0)::BIGINT AS readings
FROM weather_fetch_plan LEFT JOIN weather_fetch USING (airport_code)
WHERE is_pending = 1
GROUP BY airport_code
