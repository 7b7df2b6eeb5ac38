-- Minutes lost per flight to each cause, by airline and year.
-- Uses: study_flights
SELECT
    airline, year,
    round_even(sum(delay_due_carrier) / count(*) * 1000, 0) / 1000 AS carrier_delay,
    round_even(sum(delay_due_weather) / count(*) * 1000, 0) / 1000 AS weather_delay,
    round_even(sum(delay_due_nas) / count(*) * 1000, 0) / 1000 AS nas_delay,
    round_even(sum(delay_due_security) / count(*) * 1000, 0) / 1000 AS security_delay,
    round_even(sum(delay_due_late_aircraft) / count(*) * 1000, 0) / 1000 AS late_ac_delay,
    count(*) AS total_flights
FROM study_flights
WHERE airline IS NOT NULL
GROUP BY airline, year
