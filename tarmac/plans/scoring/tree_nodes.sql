-- One row per node of the saved trees.
SELECT
    tree_id, model_name, round_no, class_no,
    unnest(range(len(nodes)))::INT AS position,
    unnest(nodes, recursive := true)
FROM model_trees
