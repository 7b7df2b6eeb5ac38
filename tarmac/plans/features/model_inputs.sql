-- The 23 model inputs and both labels.
-- Uses: feature_matrix, flight_weather, flight_brackets
SELECT
    row_id, dep_hour, day_of_week, month, season, day_of_month, distance, crs_elapsed_time,
    airline_code_enc, origin_enc, dest_enc, airline_delay_rate, route_delay_rate, congestion_score,
    is_holiday, time_of_day, route_frequency, year,
    temperature, precipitation, windspeed, cloudcover, weathercode, is_severe_weather,
    is_delayed, delay_bracket
FROM feature_matrix JOIN flight_weather USING (row_id) JOIN flight_brackets USING (row_id)
