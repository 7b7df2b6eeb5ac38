-- Operated, dated and complete flights with calendar columns and delay labels.
-- Uses: parsed_flights
SELECT
    row_id, fl_date,
    regexp_replace(
        regexp_replace(airline, '\.$', ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
    ) AS airline,
    airline_dot, airline_code, dot_code, fl_number, origin, origin_city, dest, dest_city,
    crs_dep_time, dep_time,
    coalesce(dep_delay, 0) AS dep_delay,
    crs_arr_time, arr_time,
    coalesce(arr_delay, 0) AS arr_delay,
    crs_elapsed_time, elapsed_time, air_time, distance,
    coalesce(delay_due_carrier, 0) AS delay_due_carrier,
    coalesce(delay_due_weather, 0) AS delay_due_weather,
    coalesce(delay_due_nas, 0) AS delay_due_nas,
    coalesce(delay_due_security, 0) AS delay_due_security,
    coalesce(delay_due_late_aircraft, 0) AS delay_due_late_aircraft,
    year(fl_date)::INT AS year,
    month(fl_date)::INT AS month,
    (isodow(fl_date) - 1)::INT AS day_of_week,
    day(fl_date)::INT AS day_of_month,
    [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1][month(fl_date)] AS season,
    try_cast(floor(crs_dep_time / 100) AS INT) AS dep_hour,
    CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END AS is_delayed,
    CASE WHEN dep_delay > 0 THEN dep_delay ELSE 0 END AS delay_minutes
FROM parsed_flights
WHERE is_operated AND is_complete AND fl_date IS NOT NULL
