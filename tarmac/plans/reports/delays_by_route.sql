-- Punctuality of each busy route, with the place of both ends.
-- Uses: study_flights, clean_airports
WITH routes AS (
    SELECT
        origin, dest,
        count(*) AS total_flights,
        sum(is_delayed)::BIGINT AS delayed_flights,
        round_even(avg(dep_delay) * 100, 0) / 100 AS avg_delay_mins,
        avg(distance) AS avg_distance,
        delayed_flights / total_flights AS delay_rate
    FROM study_flights
    GROUP BY origin, dest
    HAVING count(*) >= 50
)
SELECT
    routes.*,
    o.latitude AS origin_lat, o.longitude AS origin_lon, o.city AS origin_city, o.state AS origin_state,
    d.latitude AS dest_lat, d.longitude AS dest_lon, d.city AS dest_city, d.state AS dest_state
FROM routes
LEFT JOIN clean_airports o ON o.airport_code = origin
LEFT JOIN clean_airports d ON d.airport_code = dest
