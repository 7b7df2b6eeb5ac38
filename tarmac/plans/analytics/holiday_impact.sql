-- Punctuality around each holiday and on its year's ordinary days.
-- Uses: feature_matrix
SELECT
    holiday_date, holiday_name,
    count(row_id) AS total_flights,
    count(*) FILTER (is_delayed = 1) AS delayed_flights,
    avg(is_delayed) AS delay_rate,
    (SELECT avg(f.is_delayed) FROM feature_matrix f WHERE f.year = year(holiday_date) AND f.is_holiday = 0)
        AS ordinary_rate
FROM holiday_dates LEFT JOIN study_flights ON fl_date BETWEEN holiday_date - 2 AND holiday_date + 2
WHERE year(holiday_date) IN (SELECT year FROM study_flights)
GROUP BY holiday_date, holiday_name
