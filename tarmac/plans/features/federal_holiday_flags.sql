-- Whether a study flight lies within two days of a US federal holiday of a year with flights.
-- Uses: study_flights
WITH days AS (
    SELECT DISTINCT make_date(year, 1, 1) + unnest(range(-1, 367))::INT AS date
    FROM (SELECT DISTINCT year FROM study_flights)
),
fixed AS (
    SELECT date FROM days
    WHERE (month(date), day(date)) IN ((1, 1), (7, 4), (11, 11), (12, 25))
        OR (month(date) = 6 AND day(date) = 19 AND year(date) >= 2021)
),
calendar AS (
    SELECT date FROM fixed
    UNION SELECT date - 1 FROM fixed WHERE dayname(date) = 'Saturday'
    UNION SELECT date + 1 FROM fixed WHERE dayname(date) = 'Sunday'
    UNION SELECT date FROM days
    WHERE (month(date), (day(date) + 6) // 7, dayname(date)) IN (
            (1, 3, 'Monday'), (2, 3, 'Monday'), (9, 1, 'Monday'), (10, 2, 'Monday'), (11, 4, 'Thursday')
        )
        OR (dayname(date) = 'Monday' AND month(date) = 5 AND month(date + 7) = 6)
),
holidays AS (
    SELECT date FROM calendar WHERE year(date) IN (SELECT year FROM study_flights)
)
SELECT row_id, fl_date, (EXISTS (FROM holidays WHERE abs(fl_date - date) <= 2))::INT AS is_holiday
FROM study_flights
