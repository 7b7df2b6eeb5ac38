-- Pairs of an airline's legs with a layover of 30 to 240 minutes, and those that delays cut below 30.
-- Uses: clean_flights, flight_upsert
WITH timed AS (
    SELECT
        airline_code, origin, dest, year, dep_delay, arr_delay,
        (fl_date - DATE '1970-01-01') * 1440 + floor(crs_dep_time / 100) * 60 + crs_dep_time % 100 AS departure,
        (fl_date - DATE '1970-01-01') * 1440 + floor(crs_arr_time / 100) * 60 + crs_arr_time % 100 AS same_day,
        same_day + if(same_day < departure - 360, 1440, 0) AS arrival
    FROM clean_flights
    WHERE row_id IN (SELECT row_id FROM flight_upsert)
        AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time = floor(crs_dep_time)
        AND crs_arr_time BETWEEN 0 AND 2400 AND crs_arr_time = floor(crs_arr_time)
)
SELECT
    inbound.dest AS airport_code, inbound.airline_code, inbound.year,
    count(*) AS connections,
    count(*) FILTER (onward.departure - inbound.arrival + onward.dep_delay - inbound.arr_delay < 30) AS missed,
    missed / connections AS miss_rate
FROM timed inbound JOIN timed onward ON onward.airline_code = inbound.airline_code AND onward.origin = inbound.dest
WHERE onward.departure - inbound.arrival BETWEEN 30 AND 240 AND onward.dest <> inbound.origin
GROUP BY 1, 2, 3
