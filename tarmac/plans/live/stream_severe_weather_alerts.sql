-- Departures with severe weather at their origin in the same hour or in the two hours before.
-- Uses: clean_flights, weather_hourly
SELECT
    row_id, origin,
    f.fl_date + to_hours(f.dep_hour) AS flight_time,
    w.fl_date + to_hours(w.dep_hour) AS weather_time,
    max(weathercode) AS weathercode
FROM clean_flights f JOIN weather_hourly w ON w.airport_code = f.origin
WHERE f.dep_hour BETWEEN 0 AND 24
    AND is_severe_weather = 1
    AND (f.fl_date - w.fl_date) * 24 + f.dep_hour - w.dep_hour BETWEEN 0 AND 2
GROUP BY row_id, origin, flight_time, weather_time
