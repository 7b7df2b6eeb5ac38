-- The flights due to leave the same airport in the two hours before each flight.
-- Uses: timed_flights
SELECT
    row_id, origin, scheduled_at,
    count(*) OVER recent AS prior_flights,
    count(*) FILTER (is_delayed = 1) OVER recent AS prior_delayed,
    avg(delay_minutes) OVER recent AS prior_avg_delay
FROM timed_flights
WINDOW recent AS (
    PARTITION BY origin ORDER BY scheduled_at
    RANGE BETWEEN INTERVAL 120 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING
)
