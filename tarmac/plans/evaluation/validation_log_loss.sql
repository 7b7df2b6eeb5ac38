-- Binary and four-class log loss.
-- Uses: known_outcomes
WITH chances (model_version, task, chance) AS (
    SELECT model_version, 'binary', CASE WHEN is_delayed = 1 THEN delay_prob ELSE 1 - delay_prob END
    FROM known_outcomes WHERE has_delay_score
    UNION ALL
    SELECT model_version, 'bracket', bracket_probs[bracket_actual + 1]
    FROM known_outcomes WHERE has_bracket_score
)
SELECT model_version, task, count(*) AS scores, avg(-ln(greatest(chance, 1e-15))) AS log_loss
FROM chances
GROUP BY model_version, task
