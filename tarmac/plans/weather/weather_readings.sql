-- The cached readings, with NaN as null.
SELECT
    airport_code, fl_date, dep_hour,
    if(isnan(temperature), NULL, temperature) AS temperature,
    if(isnan(precipitation), NULL, precipitation) AS precipitation,
    if(isnan(windspeed), NULL, windspeed) AS windspeed,
    if(isnan(cloudcover), NULL, cloudcover) AS cloudcover,
    if(isnan(weathercode), NULL, weathercode) AS weathercode
FROM weather_cache
