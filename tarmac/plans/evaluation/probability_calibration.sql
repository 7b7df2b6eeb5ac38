-- Stated against observed delay rates in ten bins of probability.
-- Uses: known_outcomes
SELECT
    model_version,
    least(floor(10 * delay_prob), 9)::INT AS prob_bin,
    count(*) AS scores,
    avg(delay_prob) AS mean_prob,
    avg(is_delayed) AS observed_rate,
    avg((delay_prob - is_delayed) ** 2) AS brier
FROM known_outcomes
WHERE has_delay_score
GROUP BY model_version, prob_bin
