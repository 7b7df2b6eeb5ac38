-- Per airline, the kept records that were patched, contradict themselves or repeat a flight.
-- Uses: clean_flights
WITH kept AS (
    SELECT
        p.*, c.dep_hour,
        c.delay_due_carrier + c.delay_due_weather + c.delay_due_nas + c.delay_due_security
            + c.delay_due_late_aircraft AS explained,
        row_number() OVER (
            PARTITION BY c.fl_date, c.airline_code, c.fl_number, c.origin, c.dest ORDER BY c.row_id
        ) AS copy_no
    FROM clean_flights c JOIN parsed_flights p USING (row_id)
)
SELECT
    airline_code,
    count(*) AS total_flights,
    count(*) FILTER (dep_delay IS NULL) AS delay_filled,
    count(*) FILTER (dep_hour IS NULL) AS hour_unknown,
    count(*) FILTER (distance IS NULL OR distance <= 0) AS bad_distance,
    count(*) FILTER (arr_delay >= 15 AND nullif(abs(explained - arr_delay), 'NaN') > 0.5) AS causes_mismatch,
    count(*) FILTER (nullif(abs(taxi_out + air_time + taxi_in - elapsed_time), 'NaN') > 0.5)
        AS duration_mismatch,
    count(fl_number) FILTER (copy_no > 1) AS repeated_records
FROM kept
GROUP BY airline_code
