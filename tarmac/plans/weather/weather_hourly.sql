-- Cached readings reduced to one per airport and hour.
-- Uses: weather_readings
SELECT
    airport_code, fl_date, dep_hour,
    avg(temperature) AS temperature,
    coalesce(sum(precipitation), 0) AS precipitation,
    max(windspeed) AS windspeed,
    avg(cloudcover) AS cloudcover,
    max(weathercode) AS weathercode,
    CASE WHEN max(weathercode) >= 51 THEN 1 ELSE 0 END AS is_severe_weather
FROM weather_readings
GROUP BY airport_code, fl_date, dep_hour
