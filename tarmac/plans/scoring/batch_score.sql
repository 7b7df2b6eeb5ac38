-- Each flight's scores under both saved models.
-- Uses: leaves_reached
WITH margins AS (
    SELECT
        row_id,
        coalesce(sum(leaf_value) FILTER (model_name = 'binary'), 0) AS margin,
        [
            coalesce(sum(leaf_value) FILTER (model_name = 'bracket' AND class_no = 0), 0),
            coalesce(sum(leaf_value) FILTER (model_name = 'bracket' AND class_no = 1), 0),
            coalesce(sum(leaf_value) FILTER (model_name = 'bracket' AND class_no = 2), 0),
            coalesce(sum(leaf_value) FILTER (model_name = 'bracket' AND class_no = 3), 0)
        ] AS votes,
        exp(votes[1]) + exp(votes[2]) + exp(votes[3]) + exp(votes[4]) AS total
    FROM model_inputs LEFT JOIN leaves_reached USING (row_id)
    GROUP BY row_id
)
SELECT
    row_id, margin,
    1 / (1 + exp(-margin)) AS delay_prob,
    (margin > 0)::INT AS is_delayed_predicted,
    exp(votes[1]) / total AS bracket_prob_0,
    exp(votes[2]) / total AS bracket_prob_1,
    exp(votes[3]) / total AS bracket_prob_2,
    exp(votes[4]) / total AS bracket_prob_3,
    list_position(votes, list_max(votes)) - 1 AS bracket_predicted
FROM margins
