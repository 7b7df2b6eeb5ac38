-- Each study flight's latest coded weather of the three hours before it, in New York time.
-- Uses: study_flights, clean_airports, weather_hourly
WITH departures AS (
    SELECT
        row_id, origin,
        CASE WHEN longitude BETWEEN -180 AND 180 THEN -floor((longitude + 82.5) / 15)::INT ELSE 0 END
            AS hour_shift,
        (fl_date - DATE '1970-01-01') * 24 + dep_hour + hour_shift AS hour
    FROM study_flights LEFT JOIN clean_airports ON airport_code = origin
),
coded AS (
    SELECT *, (fl_date - DATE '1970-01-01') * 24 + dep_hour AS hour
    FROM weather_hourly
    WHERE weathercode IS NOT NULL
)
SELECT
    row_id, hour_shift, (d.hour - w.hour)::INT AS age_hours,
    temperature, precipitation, windspeed, cloudcover, weathercode
FROM departures d LEFT JOIN coded w ON w.airport_code = d.origin AND d.hour - w.hour BETWEEN 0 AND 3
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY w.hour DESC) = 1
