-- Punctuality per departure hour, weekday and month.
-- Uses: study_flights
SELECT
    dep_hour, day_of_week, month, season,
    count(*) AS total_flights,
    sum(is_delayed)::BIGINT AS delayed_flights,
    round_even(avg(dep_delay) * 100, 0) / 100 AS avg_delay_mins,
    delayed_flights / total_flights AS delay_rate,
    dayname(min(fl_date)) AS day_name,
    ['Winter', 'Spring', 'Summer', 'Fall'][season] AS season_name,
    left(monthname(min(fl_date)), 3) AS month_name
FROM study_flights
GROUP BY dep_hour, day_of_week, month, season
