-- Runs of at least two delayed departures of an airport that are at most an hour apart.
-- Uses: timed_flights
WITH marked AS (
    SELECT
        *,
        scheduled_at > lag(scheduled_at) OVER (PARTITION BY origin ORDER BY scheduled_at) + INTERVAL 60 MINUTES
            AS after_a_pause
    FROM timed_flights
    WHERE is_delayed = 1
),
numbered AS (
    SELECT *, count(*) FILTER (after_a_pause) OVER (PARTITION BY origin ORDER BY scheduled_at) AS episode
    FROM marked
)
SELECT
    origin,
    min(scheduled_at) AS episode_start,
    max(scheduled_at) AS episode_end,
    count(*) AS delayed_flights,
    sum(delay_minutes) AS total_delay_minutes
FROM numbered
GROUP BY origin, episode
HAVING count(*) >= 2
