-- The flights whose latest record survives cleaning.
-- Uses: clean_flights
SELECT fl_date, airline_code, fl_number, origin, dest, row_id, dep_hour, dep_delay, arr_delay, is_delayed
FROM clean_flights
WHERE fl_number IS NOT NULL
    AND row_id IN (SELECT max(row_id) FROM raw_flights GROUP BY fl_date, airline_code, fl_number, origin, dest)
