-- How many flights have a reading, and how many a weather code other than 0.
-- Uses: flight_weather
SELECT
    count(*) AS total_flights,
    count(*) FILTER (weathercode <> 0) AS nonzero_code_flights,
    count(*) FILTER (has_weather = 1) AS matched_flights,
    100 * avg((weathercode <> 0)::INT) AS nonzero_code_pct,
    100 * avg(has_weather) AS matched_pct,
    (SELECT count(DISTINCT airport_code) FROM weather_cache) AS weather_airports
FROM flight_weather
