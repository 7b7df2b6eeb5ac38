-- Each airport's delay rate over the last 7 and 28 days.
-- Uses: study_flights
SELECT
    d.origin, d.fl_date,
    count(*) FILTER (f.fl_date = d.fl_date) AS total_flights,
    count(*) FILTER (f.fl_date = d.fl_date AND is_delayed = 1) AS delayed_flights,
    count(*) FILTER (f.fl_date > d.fl_date - 7) AS flights_7d,
    avg(is_delayed) FILTER (f.fl_date > d.fl_date - 7) AS delay_rate_7d,
    count(*) AS flights_28d,
    avg(is_delayed) AS delay_rate_28d
FROM (SELECT DISTINCT origin, fl_date FROM study_flights) d
JOIN study_flights f ON f.origin = d.origin AND f.fl_date BETWEEN d.fl_date - 27 AND d.fl_date
GROUP BY d.origin, d.fl_date
