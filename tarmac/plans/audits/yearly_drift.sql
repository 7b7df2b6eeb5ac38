-- Total variation distance between each year's shares and those of 2019.
-- Uses: clean_flights
WITH observed (year, variable, value) AS (
    SELECT year, 'airline_code', [airline_code] FROM clean_flights
    UNION ALL SELECT year, 'origin', [origin] FROM clean_flights
    UNION ALL SELECT year, 'route', [origin, dest] FROM clean_flights
    UNION ALL SELECT year, 'dep_hour', [coalesce(dep_hour, 0)::VARCHAR] FROM clean_flights
    UNION ALL SELECT year, 'delay_bracket',
        [delay_minutes < 15, delay_minutes < 45, delay_minutes < 120]::VARCHAR[] FROM clean_flights
),
shares AS (
    SELECT year, variable, value, count(*) / sum(count(*)) OVER (PARTITION BY year, variable) AS share
    FROM observed
    GROUP BY year, variable, value
),
base AS (
    SELECT others.year, variable, value, share AS base_share
    FROM shares JOIN (SELECT DISTINCT year, variable FROM shares) others USING (variable)
    WHERE shares.year = 2019
)
SELECT
    year, variable,
    sum(abs(coalesce(share, 0) - coalesce(base_share, 0))) / 2 AS drift,
    count(*) FILTER (base_share IS NULL) AS new_values,
    count(*) FILTER (share IS NULL) AS lost_values
FROM shares FULL JOIN base USING (year, variable, value)
WHERE year <> 2019 AND EXISTS (FROM base)
GROUP BY year, variable
