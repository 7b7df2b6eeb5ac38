-- The feature matrix with the weather of the resumed cache, and the delay bracket.
-- Uses: feature_matrix, weather_cache_resume, flight_brackets
WITH hours AS (
    SELECT
        airport_code AS origin, fl_date, dep_hour,
        avg(temperature) AS degrees, sum(precipitation) AS rain, max(windspeed) AS wind,
        avg(cloudcover) AS cloud, max(weathercode) AS code
    FROM weather_cache_resume
    GROUP BY airport_code, fl_date, dep_hour
)
SELECT
    f.*,
    coalesce(degrees, 15) AS temperature,
    coalesce(rain, 0) AS precipitation,
    coalesce(wind, 8) AS windspeed,
    coalesce(cloud, 25) AS cloudcover,
    coalesce(code, 0) AS weathercode,
    CASE WHEN code >= 51 THEN 1 ELSE 0 END AS is_severe_weather,
    delay_bracket
FROM feature_matrix f
JOIN flight_brackets USING (row_id)
LEFT JOIN hours USING (origin, fl_date, dep_hour)
