-- The clean flights whose scheduled time is a clock time, with that time.
-- Uses: clean_flights
SELECT
    *, fl_date + to_hours(dep_hour) + to_minutes(try_cast(crs_dep_time % 100 AS INT)) AS scheduled_at
FROM clean_flights
WHERE crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time = floor(crs_dep_time)
