-- Clean flights outside the pandemic years, with an unknown hour as midnight.
-- Uses: clean_flights
SELECT
    row_id, fl_date, airline, airline_code, origin, dest,
    coalesce(dep_hour, 0) AS dep_hour,
    day_of_week, month, year, season, day_of_month, distance, crs_elapsed_time,
    delay_due_carrier, delay_due_weather, delay_due_nas, delay_due_security, delay_due_late_aircraft,
    dep_delay, arr_delay, is_delayed, delay_minutes
FROM clean_flights
WHERE year NOT IN (2020, 2021)
