-- The lookup features of flights from 2023 on, learned from the years before.
-- Uses: study_flights
WITH past AS (
    SELECT * FROM study_flights WHERE year < 2023
),
airlines AS (
    SELECT airline_code, avg(is_delayed) AS rate, row_number() OVER (ORDER BY airline_code) - 1 AS code
    FROM past GROUP BY airline_code
),
origins AS (SELECT origin, row_number() OVER (ORDER BY origin) - 1 AS code FROM past GROUP BY origin),
dests AS (SELECT dest, row_number() OVER (ORDER BY dest) - 1 AS code FROM past GROUP BY dest),
routes AS (SELECT origin, dest, avg(is_delayed) AS rate, count(*) AS flights FROM past GROUP BY origin, dest),
cells AS (
    SELECT origin, dep_hour, (n - min(n) OVER ()) / nullif(max(n) OVER () - min(n) OVER (), 0) AS score
    FROM (SELECT origin, dep_hour, count(*) AS n FROM past GROUP BY origin, dep_hour)
)
SELECT
    row_id,
    coalesce(airlines.rate, (SELECT avg(is_delayed) FROM past)) AS airline_delay_rate,
    coalesce(routes.rate, (SELECT avg(is_delayed) FROM past)) AS route_delay_rate,
    coalesce(cells.score, 0) AS congestion_score,
    coalesce(routes.flights, 0) AS route_frequency,
    coalesce(airlines.code, -1)::INT AS airline_code_enc,
    coalesce(origins.code, -1)::INT AS origin_enc,
    coalesce(dests.code, -1)::INT AS dest_enc
FROM study_flights
LEFT JOIN airlines USING (airline_code)
LEFT JOIN origins USING (origin)
LEFT JOIN dests USING (dest)
LEFT JOIN routes USING (origin, dest)
LEFT JOIN cells USING (origin, dep_hour)
WHERE year >= 2023
