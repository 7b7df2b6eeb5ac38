-- The leaf value that each flight reaches in each saved tree.
-- Uses: input_values, tree_nodes
WITH RECURSIVE walk (row_id, tree_id, position) AS (
    SELECT row_id, unnest((SELECT list(tree_id) FROM model_trees)), 0 FROM model_inputs
    UNION ALL
    SELECT
        walk.row_id, tree_id,
        CASE WHEN feature_value IS NULL THEN missing_node WHEN feature_value < threshold THEN yes_node ELSE no_node END
    FROM walk
    JOIN tree_nodes USING (tree_id, position)
    JOIN input_values v ON v.row_id = walk.row_id AND feature_code = feature
)
SELECT row_id, model_name, round_no, class_no, leaf_value
FROM walk JOIN tree_nodes USING (tree_id, position)
WHERE feature IS NULL
