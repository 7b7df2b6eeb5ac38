-- Flights and delays per airport and month.
-- Uses: study_flights
SELECT
    origin, year, month,
    count(*) AS total_flights,
    sum(is_delayed)::BIGINT AS delayed_flights,
    delayed_flights / total_flights AS delay_rate,
    sum(delay_minutes) AS total_delay_minutes
FROM study_flights
GROUP BY origin, year, month
