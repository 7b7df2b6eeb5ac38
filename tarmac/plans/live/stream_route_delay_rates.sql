-- Frequency and delay rate of each route, counting every flight once.
-- Uses: flight_upsert
SELECT
    origin, dest,
    count(*) AS route_frequency,
    sum(is_delayed)::BIGINT AS delayed_flights,
    avg(is_delayed) AS route_delay_rate
FROM flight_upsert
WHERE year(fl_date) NOT IN (2020, 2021)
GROUP BY origin, dest
