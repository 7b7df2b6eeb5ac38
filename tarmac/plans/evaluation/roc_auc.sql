-- The area under the ROC curve, from the rank sum of the delayed flights.
-- Uses: known_outcomes
WITH ranked AS (
    SELECT model_version, is_delayed, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM known_outcomes
    WHERE has_delay_score
    WINDOW by_score AS (PARTITION BY model_version ORDER BY delay_prob)
)
SELECT
    model_version,
    count(*) FILTER (is_delayed = 1) AS positives,
    count(*) FILTER (is_delayed = 0) AS negatives,
    (sum(mid_rank * is_delayed) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY model_version
