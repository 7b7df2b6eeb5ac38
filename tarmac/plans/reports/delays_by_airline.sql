-- Monthly punctuality and delay causes of each airline.
-- Uses: study_flights
SELECT
    airline, airline_code, year, month,
    count(*) AS total_flights,
    sum(is_delayed)::BIGINT AS delayed_flights,
    round_even(avg(dep_delay) * 100, 0) / 100 AS avg_delay_mins,
    avg(arr_delay) AS avg_arr_delay,
    avg(delay_due_carrier) AS carrier_delay,
    avg(delay_due_weather) AS weather_delay,
    avg(delay_due_nas) AS nas_delay,
    avg(delay_due_late_aircraft) AS late_ac_delay,
    delayed_flights / total_flights AS delay_rate
FROM study_flights
WHERE airline IS NOT NULL
GROUP BY airline, airline_code, year, month
