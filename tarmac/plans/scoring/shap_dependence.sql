-- The signed attribution of five inputs for each value that they take.
-- Uses: input_attributions
SELECT
    feature_code, feature_value,
    count(*) AS flights,
    avg(shap_value) AS mean_shap,
    min(shap_value) AS min_shap,
    max(shap_value) AS max_shap
FROM input_attributions
WHERE feature_code IN ('dep_hour', 'day_of_week', 'month', 'is_holiday', 'weathercode')
GROUP BY feature_code, feature_value
