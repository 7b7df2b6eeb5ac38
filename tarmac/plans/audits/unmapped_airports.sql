-- Served airports without coordinates, and why they have none.
-- Uses: study_flights, clean_airports
SELECT
    code AS airport_code,
    CASE
        WHEN code IN (SELECT airport_code FROM clean_airports) THEN 'no_coordinates'
        WHEN code IN (SELECT iata_code FROM raw_airports) THEN 'filtered_out'
        ELSE 'unknown'
    END AS reason,
    (SELECT count(*) FROM study_flights WHERE origin = code) AS departures,
    (SELECT count(*) FROM study_flights WHERE dest = code) AS arrivals
FROM (SELECT origin AS code FROM study_flights UNION SELECT dest FROM study_flights)
WHERE code NOT IN (SELECT airport_code FROM clean_airports WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
