-- Each airport hour's weather according to the latest usable answer that covers it.
-- Uses: weather_json_flatten
SELECT
    airport_code, fl_date, dep_hour, response_id,
    avg(temperature) AS temperature,
    coalesce(sum(precipitation), 0) AS precipitation,
    max(windspeed) AS windspeed,
    avg(cloudcover) AS cloudcover,
    max(weathercode) AS weathercode,
    CASE WHEN max(weathercode) >= 51 THEN 1 ELSE 0 END AS is_severe_weather
FROM weather_json_flatten
GROUP BY airport_code, fl_date, dep_hour, response_id
QUALIFY response_id = max(response_id) OVER (PARTITION BY airport_code, fl_date, dep_hour)
