-- One summary row for the clean flights and one for the feature matrix.
-- Uses: feature_matrix
SELECT
    stage,
    count(row_id) AS total_flights,
    count(*) FILTER (is_delayed = 1) AS delayed_flights,
    100 * avg(is_delayed) AS delayed_pct,
    min(fl_date) AS first_date,
    max(fl_date) AS last_date,
    count(DISTINCT airline) AS airlines,
    count(DISTINCT origin) AS origins,
    coalesce(array_to_string(list_sort(list(DISTINCT year)), ','), '') AS years,
    CASE WHEN stage = 'features' THEN count(*) FILTER (is_holiday = 1) END AS holiday_flights
FROM (VALUES ('clean'), ('features')) AS stages (stage)
LEFT JOIN (
    SELECT 'clean' AS stage, * FROM clean_flights
    UNION ALL BY NAME
    SELECT 'features' AS stage, * FROM feature_matrix
) USING (stage)
GROUP BY stage
