-- Every raw flight record with its text fields parsed, nothing filled in and nothing dropped.
SELECT
    * REPLACE (
        if(isnan(dep_time), NULL, dep_time) AS dep_time,
        if(isnan(taxi_out), NULL, taxi_out) AS taxi_out,
        if(isnan(taxi_in), NULL, taxi_in) AS taxi_in,
        if(isnan(crs_arr_time), NULL, crs_arr_time) AS crs_arr_time,
        if(isnan(arr_time), NULL, arr_time) AS arr_time,
        if(isnan(crs_elapsed_time), NULL, crs_elapsed_time) AS crs_elapsed_time,
        if(isnan(elapsed_time), NULL, elapsed_time) AS elapsed_time,
        if(isnan(air_time), NULL, air_time) AS air_time,
        if(isnan(distance), NULL, distance) AS distance,
        if(isnan(delay_due_carrier), NULL, delay_due_carrier) AS delay_due_carrier,
        if(isnan(delay_due_weather), NULL, delay_due_weather) AS delay_due_weather,
        if(isnan(delay_due_nas), NULL, delay_due_nas) AS delay_due_nas,
        if(isnan(delay_due_security), NULL, delay_due_security) AS delay_due_security,
        if(isnan(delay_due_late_aircraft), NULL, delay_due_late_aircraft) AS delay_due_late_aircraft,
        numbers[1] AS crs_dep_time,
        numbers[2] AS dep_delay,
        numbers[3] AS arr_delay,
        real_date AS fl_date
    ),
    coalesce(cancelled = 0 AND diverted = 0, false) AS is_operated,
    origin IS NOT NULL AND dest IS NOT NULL AND airline_code IS NOT NULL AS is_complete
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(fl_date, '\d{4}-\d\d-\d\d') AND fl_date >= '0001'
            THEN try_cast(fl_date AS DATE)
        END AS real_date,
        list_transform([crs_dep_time, dep_delay, arr_delay], lambda field:
            CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(field AS DOUBLE))
                THEN try_cast(field AS DOUBLE)
            END
        ) AS numbers
    FROM raw_flights
)
