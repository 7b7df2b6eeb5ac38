-- All 16 cells of actual against predicted bracket.
-- Uses: known_outcomes
WITH scores AS (
    SELECT * FROM known_outcomes WHERE has_bracket_score
),
cells AS (
    SELECT *, unnest([0, 1, 2, 3]) AS bracket_predicted
    FROM (SELECT DISTINCT model_version, unnest([0, 1, 2, 3]) AS bracket_actual FROM scores)
)
SELECT
    model_version, bracket_actual, bracket_predicted,
    count(score_id) AS flights,
    flights / nullif(sum(count(score_id)) OVER (PARTITION BY model_version, bracket_actual), 0)
        AS share_of_actual,
    avg(actual_delay) AS avg_actual_delay
FROM cells LEFT JOIN scores USING (model_version, bracket_actual, bracket_predicted)
GROUP BY model_version, bracket_actual, bracket_predicted
