-- Each airline's ten most often delayed routes, beside the rate of the other airlines there.
-- Uses: study_flights
WITH routes AS (
    SELECT
        airline_code, origin, dest,
        count(*) AS total_flights,
        sum(is_delayed)::BIGINT AS delayed_flights,
        delayed_flights / total_flights AS delay_rate
    FROM study_flights
    GROUP BY airline_code, origin, dest
    HAVING count(*) >= 20
)
SELECT
    airline_code,
    (row_number() OVER (
        PARTITION BY airline_code ORDER BY delay_rate DESC, total_flights DESC, origin, dest
    ))::INT AS route_rank,
    origin, dest, total_flights, delayed_flights, delay_rate,
    (
        SELECT avg(is_delayed) FROM study_flights f
        WHERE f.origin = r.origin AND f.dest = r.dest AND f.airline_code <> r.airline_code
    ) AS others_rate
FROM routes r
QUALIFY route_rank <= 10
