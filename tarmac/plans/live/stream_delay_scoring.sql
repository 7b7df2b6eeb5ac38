-- The delay model's score of each flight from 2023 on, with lookups frozen before that year.
-- Uses: model_inputs, frozen_lookup_features, tree_nodes
WITH RECURSIVE inputs AS (
    SELECT
        frozen.*,
        (EXISTS (FROM holiday_dates WHERE abs(fl_date - holiday_date) <= 2))::INT AS is_holiday,
        own.* EXCLUDE (
            row_id, is_holiday, airline_delay_rate, route_delay_rate, congestion_score, route_frequency,
            airline_code_enc, origin_enc, dest_enc
        )
    FROM frozen_lookup_features frozen JOIN model_inputs own USING (row_id) JOIN study_flights USING (row_id)
),
new_values AS (
    SELECT *
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::DOUBLE FROM inputs)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_id))))
),
walk (row_id, tree_id, position) AS (
    SELECT row_id, unnest((SELECT list(tree_id) FROM model_trees WHERE model_name = 'binary')), 0 FROM inputs
    UNION ALL
    SELECT
        row_id, tree_id,
        CASE WHEN value IS NULL THEN missing_node WHEN value < threshold THEN yes_node ELSE no_node END
    FROM walk JOIN tree_nodes USING (tree_id, position) JOIN new_values USING (row_id, feature)
),
margins AS (
    SELECT row_id, coalesce(sum(leaf_value) FILTER (feature IS NULL), 0) AS margin
    FROM inputs LEFT JOIN (walk JOIN tree_nodes USING (tree_id, position)) USING (row_id)
    GROUP BY row_id
)
SELECT row_id, 1 / (1 + exp(-margin)) AS delay_prob, (margin > 0)::INT AS is_delayed_predicted FROM margins
