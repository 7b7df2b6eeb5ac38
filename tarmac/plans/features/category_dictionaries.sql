-- The codes that the feature matrix gives to airlines and airports.
-- Uses: feature_matrix
SELECT 'airline_code' AS column_name, airline_code AS category, airline_code_enc AS code, count(*) AS flights
FROM feature_matrix GROUP BY ALL
UNION ALL SELECT 'origin', origin, origin_enc, count(*) FROM feature_matrix GROUP BY ALL
UNION ALL SELECT 'dest', dest, dest_enc, count(*) FROM feature_matrix GROUP BY ALL
