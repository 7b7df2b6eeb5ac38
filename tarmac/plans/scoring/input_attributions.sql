-- The Shapley value of each flight's inputs under the delay model, from its definition as a sum over subsets.
-- A set of the inputs on a leaf's path is a bit mask.
-- Uses: input_values, tree_nodes
WITH RECURSIVE branches AS (
    SELECT
        parent.tree_id, parent.position AS parent, child.position AS child, parent.feature, parent.threshold,
        child.position = parent.yes_node AS takes_low,
        child.position = parent.missing_node AS takes_missing,
        child.cover / parent.cover AS share
    FROM tree_nodes parent
    JOIN tree_nodes child
        ON child.tree_id = parent.tree_id AND child.position IN (parent.yes_node, parent.no_node)
),
ancestry (tree_id, leaf, leaf_value, child) AS (
    SELECT tree_id, position, leaf_value, position FROM tree_nodes WHERE feature IS NULL AND model_name = 'binary'
    UNION ALL
    SELECT tree_id, leaf, leaf_value, parent FROM ancestry JOIN branches USING (tree_id, child)
),
tests AS (
    SELECT *, 1 << (dense_rank() OVER (PARTITION BY tree_id, leaf ORDER BY feature) - 1) AS bit
    FROM ancestry JOIN branches USING (tree_id, child)
),
players AS (
    SELECT
        tree_id, leaf, leaf_value, feature, bit,
        product(share) AS share,
        (count(*) OVER (PARTITION BY tree_id, leaf))::INT AS n
    FROM tests
    GROUP BY tree_id, leaf, leaf_value, feature, bit
),
worths AS (
    SELECT
        tree_id, leaf, agreeing, known,
        leaf_value * product(CASE WHEN known & bit = 0 THEN share ELSE sign(agreeing & bit) END) AS worth
    FROM (SELECT *, unnest(range(1 << n)) AS known FROM (SELECT *, unnest(range(1 << n)) AS agreeing FROM players))
    GROUP BY tree_id, leaf, leaf_value, agreeing, known
),
leaf_shapley AS (
    SELECT
        tree_id, leaf, agreeing, feature,
        sum(
            CASE WHEN known & bit = 0 THEN -worth ELSE worth END
            * factorial(bit_count(known & ~bit)) * factorial(n - 1 - bit_count(known & ~bit)) / factorial(n)
        ) AS shap_value
    FROM worths JOIN players USING (tree_id, leaf)
    GROUP BY tree_id, leaf, agreeing, feature
),
agreements AS (
    SELECT
        row_id, tree_id, leaf,
        bit_or(bit) - bit_or(
            CASE WHEN coalesce((feature_value < threshold) = takes_low, takes_missing) THEN 0 ELSE bit END
        ) AS agreeing
    FROM tests JOIN input_values ON feature_code = feature
    GROUP BY row_id, tree_id, leaf
),
totals AS (
    SELECT row_id, feature AS feature_code, sum(shap_value) AS shap_value
    FROM agreements JOIN leaf_shapley USING (tree_id, leaf, agreeing)
    GROUP BY row_id, feature
)
SELECT row_id, feature_code, feature_value, coalesce(shap_value, 0) AS shap_value
FROM input_values LEFT JOIN totals USING (row_id, feature_code)
