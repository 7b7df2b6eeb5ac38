-- The three inputs that raise the score most, for each flight predicted late.
-- Uses: input_attributions, batch_score
SELECT
    row_id,
    (row_number() OVER (PARTITION BY row_id ORDER BY shap_value DESC, feature_code))::INT AS driver_rank,
    feature_code, feature_value, shap_value
FROM input_attributions JOIN batch_score USING (row_id)
WHERE is_delayed_predicted = 1 AND shap_value > 1e-6
QUALIFY driver_rank <= 3
