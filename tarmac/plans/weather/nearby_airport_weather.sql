-- Each study flight's coded weather: its origin's own, or else the nearest within 200 km in that hour.
-- Uses: study_flights, clean_airports, weather_hourly
WITH places AS (
    SELECT airport_code, radians(latitude) AS north, radians(longitude) AS east
    FROM clean_airports
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
winners AS (
    SELECT
        row_id, w.airport_code AS weather_airport,
        if(w.airport_code = origin, 0, 2 * 6371 * asin(sqrt(
            pow(sin((b.north - a.north) / 2), 2) + cos(a.north) * cos(b.north) * pow(sin((b.east - a.east) / 2), 2)
        ))) AS distance_km,
        temperature, precipitation, windspeed, cloudcover, weathercode
    FROM study_flights
    JOIN weather_hourly w USING (fl_date, dep_hour)
    LEFT JOIN places a ON a.airport_code = origin
    LEFT JOIN places b ON b.airport_code = w.airport_code
    WHERE weathercode IS NOT NULL AND distance_km <= 200
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY w.airport_code <> origin, distance_km, w.airport_code) = 1
)
SELECT row_id, winners.* EXCLUDE (row_id) FROM study_flights LEFT JOIN winners USING (row_id)
