-- Those of the 150 busiest origins that have coordinates, and whether their weather is still to fetch.
-- Uses: study_flights, clean_airports
WITH ranked AS (
    SELECT
        origin AS airport_code,
        (row_number() OVER (ORDER BY count(*) DESC, origin))::INT AS traffic_rank,
        count(*) AS flights
    FROM study_flights
    GROUP BY origin
)
SELECT
    ranked.*, latitude, longitude,
    (airport_code NOT IN (SELECT airport_code FROM weather_cache))::INT AS is_pending
FROM ranked JOIN clean_airports USING (airport_code)
WHERE traffic_rank <= 150 AND latitude IS NOT NULL AND longitude IS NOT NULL
