-- Delay rates by departure hour and weekday.
-- Uses: study_flights
SELECT
    dep_hour,
    count(*) AS total_flights,
    avg(is_delayed) FILTER (day_of_week = 0) AS monday,
    avg(is_delayed) FILTER (day_of_week = 1) AS tuesday,
    avg(is_delayed) FILTER (day_of_week = 2) AS wednesday,
    avg(is_delayed) FILTER (day_of_week = 3) AS thursday,
    avg(is_delayed) FILTER (day_of_week = 4) AS friday,
    avg(is_delayed) FILTER (day_of_week = 5) AS saturday,
    avg(is_delayed) FILTER (day_of_week = 6) AS sunday
FROM study_flights
GROUP BY dep_hour
