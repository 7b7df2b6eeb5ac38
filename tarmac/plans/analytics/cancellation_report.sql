-- Cancelled and diverted flights by airline, month and cause.
-- Uses: parsed_flights
SELECT
    airline_code,
    year(fl_date)::INT AS year,
    month(fl_date)::INT AS month,
    count(*) AS scheduled_flights,
    count(*) FILTER (cancelled = 1) AS cancelled_flights,
    count(*) FILTER (diverted = 1) AS diverted_flights,
    count(*) FILTER (cancelled = 1 AND cancellation_code = 'A') AS by_carrier,
    count(*) FILTER (cancelled = 1 AND cancellation_code = 'B') AS by_weather,
    count(*) FILTER (cancelled = 1 AND cancellation_code = 'C') AS by_nas,
    count(*) FILTER (cancelled = 1 AND cancellation_code = 'D') AS by_security,
    cancelled_flights - by_carrier - by_weather - by_nas - by_security AS by_unknown,
    cancelled_flights / scheduled_flights AS cancellation_rate
FROM parsed_flights
WHERE airline_code IS NOT NULL AND fl_date IS NOT NULL
GROUP BY 1, 2, 3
