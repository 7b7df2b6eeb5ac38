-- The log loss of both saved models after each boosting round.
-- Uses: leaves_reached
WITH staged AS (
    SELECT DISTINCT ON (row_id, model_name, round_no)
        row_id, model_name, round_no,
        [
            coalesce(sum(leaf_value) FILTER (class_no = 0) OVER so_far, 0),
            coalesce(sum(leaf_value) FILTER (class_no = 1) OVER so_far, 0),
            coalesce(sum(leaf_value) FILTER (class_no = 2) OVER so_far, 0),
            coalesce(sum(leaf_value) FILTER (class_no = 3) OVER so_far, 0)
        ] AS votes
    FROM leaves_reached
    WINDOW so_far AS (PARTITION BY row_id, model_name ORDER BY round_no)
),
losses AS (
    SELECT
        model_name, round_no,
        -ln(greatest(1e-15, CASE model_name
            WHEN 'binary' THEN 1 / (1 + exp((1 - 2 * is_delayed) * votes[1]))
            ELSE exp(votes[delay_bracket + 1]) / list_sum(list_transform(votes, lambda vote: exp(vote)))
        END)) AS loss
    FROM staged JOIN model_inputs USING (row_id)
)
SELECT model_name, round_no, count(loss) AS flights, avg(loss) AS log_loss
FROM (SELECT DISTINCT model_name, round_no FROM model_trees WHERE model_name IN ('binary', 'bracket'))
LEFT JOIN losses USING (model_name, round_no)
GROUP BY model_name, round_no
