-- The ROC and precision-recall point of every distinct score.
-- Uses: known_outcomes
WITH points AS (
    SELECT DISTINCT
        model_version,
        delay_prob AS threshold,
        count(*) FILTER (is_delayed = 1) OVER flagged AS tp,
        count(*) FILTER (is_delayed = 0) OVER flagged AS fp,
        count(*) FILTER (is_delayed = 1) OVER version AS positives,
        count(*) FILTER (is_delayed = 0) OVER version AS negatives
    FROM known_outcomes
    WHERE has_delay_score
    WINDOW
        version AS (PARTITION BY model_version),
        flagged AS (PARTITION BY model_version ORDER BY delay_prob DESC)
)
SELECT
    model_version, threshold, tp, fp,
    tp / (tp + fp) AS precision,
    tp / greatest(positives, 1) AS recall,
    fp / greatest(negatives, 1) AS false_positive_rate,
    2 * tp / (tp + fp + positives) AS f1,
    (row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, threshold DESC) = 1)::INT AS is_best
FROM points
