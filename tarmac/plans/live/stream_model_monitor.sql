-- Weekly accuracy and calibration of each model version.
WITH scores AS (
    SELECT DISTINCT ON (score_id) *, NOT isnan(actual_delay) AND delay_prob BETWEEN 0 AND 1 AS is_usable
    FROM score_log
)
SELECT
    model_version,
    date_trunc('week', fl_date)::DATE AS week_start,
    count(*) AS scores,
    count(*) FILTER (is_usable) AS usable_scores,
    avg(delay_prob) FILTER (is_usable) AS mean_prob,
    avg((actual_delay >= 15)::INT) FILTER (is_usable) AS observed_rate,
    avg(((actual_delay >= 15) = (delay_prob > 0.5))::INT) FILTER (is_usable) AS accuracy
FROM scores
GROUP BY model_version, week_start
