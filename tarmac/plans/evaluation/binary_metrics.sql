-- Accuracy, precision, recall and F1 of the delayed-or-not prediction.
-- Uses: known_outcomes
SELECT
    model_version,
    count(*) FILTER (is_delayed = 1 AND delay_prob > 0.5) AS tp,
    count(*) FILTER (is_delayed = 0 AND delay_prob > 0.5) AS fp,
    count(*) FILTER (is_delayed = 1 AND delay_prob <= 0.5) AS fn,
    count(*) FILTER (is_delayed = 0 AND delay_prob <= 0.5) AS tn,
    (tp + tn) / count(*) AS accuracy,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM known_outcomes
WHERE has_delay_score
GROUP BY model_version
