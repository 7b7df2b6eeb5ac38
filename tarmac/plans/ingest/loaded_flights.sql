-- The clean flights whose text fits the warehouse.
-- Uses: clean_flights
SELECT * REPLACE (coalesce(dep_hour, 0) AS dep_hour)
FROM clean_flights
WHERE greatest(length(airline_code), length(origin), length(dest)) <= 10
    AND greatest(length(airline), length(airline_dot), length(origin_city), length(dest_city), 0) <= 100
