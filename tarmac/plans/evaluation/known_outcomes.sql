-- Each logged score once, if its outcome is known, with what it states and what happened.
SELECT
    *,
    (actual_delay >= 15)::INT AS is_delayed,
    CASE WHEN actual_delay < 15 THEN 0 WHEN actual_delay < 45 THEN 1 WHEN actual_delay < 120 THEN 2 ELSE 3 END
        AS bracket_actual,
    list_position(bracket_probs, list_max(bracket_probs)) - 1 AS bracket_predicted,
    delay_prob BETWEEN 0 AND 1 AS has_delay_score,
    len(bracket_probs) = 4 AND len(list_filter(bracket_probs, lambda p: p BETWEEN 0 AND 1)) = 4
        AS has_bracket_score
FROM (SELECT DISTINCT ON (score_id) * FROM score_log)
WHERE NOT isnan(actual_delay)
