-- The clean airports whose text fits the warehouse.
-- Uses: clean_airports
SELECT *
FROM clean_airports
WHERE greatest(length(airport_code), length(state)) <= 10
    AND length(airport_type) <= 50
    AND coalesce(length(city), 0) <= 100
    AND coalesce(length(airport_name), 0) <= 255
