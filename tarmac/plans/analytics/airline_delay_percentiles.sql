-- Nearest-rank percentiles of the departure delay per airline and year.
-- Uses: study_flights
SELECT
    airline_code, year, total_flights,
    delays[(50 * total_flights + 99) // 100] AS p50,
    delays[(90 * total_flights + 99) // 100] AS p90,
    delays[(99 * total_flights + 99) // 100] AS p99,
    delays[-1] AS max_delay
FROM (
    SELECT airline_code, year, count(*) AS total_flights, list(dep_delay ORDER BY dep_delay) AS delays
    FROM study_flights
    GROUP BY airline_code, year
)
