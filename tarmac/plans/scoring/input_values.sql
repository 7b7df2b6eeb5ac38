-- One row per flight and model input.
-- Uses: model_inputs
SELECT *
FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id, is_delayed, delay_bracket))::DOUBLE FROM model_inputs)
UNPIVOT INCLUDE NULLS (feature_value FOR feature_code IN (COLUMNS(* EXCLUDE (row_id))))
