-- Accuracy and ROC AUC per airline, origin and hour.
-- Uses: known_outcomes
WITH segmented AS (
    SELECT
        model_version, is_delayed, delay_prob,
        unnest(['airline_code', 'origin', 'dep_hour']) AS segment_type,
        unnest([airline_code, origin, dep_hour::VARCHAR]) AS segment
    FROM known_outcomes
    WHERE has_delay_score
),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM segmented
    WHERE segment IS NOT NULL
    WINDOW by_score AS (PARTITION BY model_version, segment_type, segment ORDER BY delay_prob)
)
SELECT
    model_version, segment_type, segment,
    count(*) AS scores,
    avg(is_delayed) AS observed_rate,
    avg(((delay_prob > 0.5)::INT = is_delayed)::INT) AS accuracy,
    (sum(mid_rank * is_delayed) - sum(is_delayed) * (sum(is_delayed) + 1) / 2)
        / nullif(sum(is_delayed) * sum(1 - is_delayed), 0) AS auc
FROM ranked
GROUP BY model_version, segment_type, segment
