-- Rows left and dropped by each cleaning rule.
-- Uses: study_flights, clean_airports
WITH served AS (
    SELECT * FROM raw_airports
    WHERE iso_country = 'US' AND type IN ('large_airport', 'medium_airport', 'small_airport')
),
steps (dataset, step_no, step_name, rows_left) AS (
    SELECT 'flights', 0, 'raw', count(*) FROM raw_flights
    UNION ALL SELECT 'flights', 1, 'operated', count(*) FROM parsed_flights WHERE is_operated
    UNION ALL SELECT 'flights', 2, 'valid_date', count(fl_date) FROM parsed_flights WHERE is_operated
    UNION ALL SELECT 'flights', 3, 'complete', count(*) FROM clean_flights
    UNION ALL SELECT 'flights', 4, 'study_years', count(*) FROM study_flights
    UNION ALL SELECT 'airports', 0, 'raw', count(*) FROM raw_airports
    UNION ALL SELECT 'airports', 1, 'country', count(*) FROM raw_airports WHERE iso_country = 'US'
    UNION ALL SELECT 'airports', 2, 'type', count(*) FROM served
    UNION ALL SELECT 'airports', 3, 'has_code', count(*) FROM served
        WHERE regexp_matches(iata_code, '[^\t-\r\x{85}\pZ]')
    UNION ALL SELECT 'airports', 4, 'first_per_code', count(*) FROM clean_airports
)
SELECT *, coalesce(lag(rows_left) OVER (PARTITION BY dataset ORDER BY step_no) - rows_left, 0) AS rows_dropped
FROM steps
