-- What a warehouse load stores and rejects.
-- Uses: loaded_airports, loaded_flights
SELECT
    (SELECT count(*) FROM loaded_airports) AS airports,
    count(*) AS flights,
    (SELECT count(*) FROM clean_airports) - (SELECT count(*) FROM loaded_airports) AS rejected_airports,
    (SELECT count(*) FROM clean_flights) - count(*) AS rejected_flights,
    count(*) FILTER (is_delayed = 1) AS delayed_flights,
    100 * avg(is_delayed) AS delayed_pct,
    count(DISTINCT airline_code) AS airlines
FROM loaded_flights
