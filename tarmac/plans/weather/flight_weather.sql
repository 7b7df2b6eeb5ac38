-- Each study flight's weather, with a default for every missing value.
-- Uses: study_flights, weather_hourly
SELECT
    row_id,
    (w.airport_code IS NOT NULL)::INT AS has_weather,
    coalesce(temperature, 15) AS temperature,
    coalesce(precipitation, 0) AS precipitation,
    coalesce(windspeed, 8) AS windspeed,
    coalesce(cloudcover, 25) AS cloudcover,
    coalesce(weathercode, 0) AS weathercode,
    coalesce(is_severe_weather, 0) AS is_severe_weather
FROM study_flights f
LEFT JOIN weather_hourly w ON w.airport_code = f.origin AND w.fl_date = f.fl_date AND w.dep_hour = f.dep_hour
