-- Each flight's base value and attributions, one column per input.
-- Uses: input_attributions
SELECT
    row_id,
    (
        SELECT coalesce(sum(leaf.leaf_value * leaf.cover / root.cover), 0)
        FROM tree_nodes leaf JOIN tree_nodes root ON root.tree_id = leaf.tree_id AND root.position = 0
        WHERE leaf.model_name = 'binary' AND leaf.feature IS NULL
    ) AS base_value,
    * EXCLUDE (row_id)
FROM (SELECT row_id, 'shap_' || feature_code AS name, shap_value FROM input_attributions)
PIVOT (sum(shap_value) FOR name IN (
    'shap_dep_hour', 'shap_day_of_week', 'shap_month', 'shap_season', 'shap_day_of_month', 'shap_distance',
    'shap_crs_elapsed_time', 'shap_airline_code_enc', 'shap_origin_enc', 'shap_dest_enc',
    'shap_airline_delay_rate', 'shap_route_delay_rate', 'shap_congestion_score', 'shap_is_holiday',
    'shap_time_of_day', 'shap_route_frequency', 'shap_year', 'shap_temperature', 'shap_precipitation',
    'shap_windspeed', 'shap_cloudcover', 'shap_weathercode', 'shap_is_severe_weather'
))
