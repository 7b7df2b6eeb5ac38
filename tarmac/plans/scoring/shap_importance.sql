-- The inputs ranked by their mean absolute attribution.
-- Uses: input_attributions
WITH names (feature_code, feature_name) AS (
    VALUES
        ('dep_hour', 'Departure Hour'), ('day_of_week', 'Day of Week'), ('month', 'Month'), ('season', 'Season'),
        ('day_of_month', 'Day of Month'), ('distance', 'Flight Distance'),
        ('crs_elapsed_time', 'Scheduled Flight Duration'), ('airline_code_enc', 'Airline'),
        ('origin_enc', 'Origin Airport'), ('dest_enc', 'Destination Airport'),
        ('airline_delay_rate', 'Airline Delay Rate'), ('route_delay_rate', 'Route Delay Rate'),
        ('congestion_score', 'Airport Congestion'), ('is_holiday', 'Holiday Period'),
        ('time_of_day', 'Time of Day'), ('route_frequency', 'Route Frequency'), ('year', 'Year'),
        ('temperature', 'Temperature'), ('precipitation', 'Precipitation'), ('windspeed', 'Wind Speed'),
        ('cloudcover', 'Cloud Cover'), ('weathercode', 'Weather Condition'),
        ('is_severe_weather', 'Severe Weather Flag')
),
means AS (
    SELECT feature_name, feature_code, coalesce(avg(abs(shap_value)), 0) AS shap_value
    FROM names LEFT JOIN input_attributions USING (feature_code)
    GROUP BY feature_name, feature_code
)
SELECT *, (row_number() OVER (ORDER BY shap_value DESC, feature_code))::INT AS rank FROM means
