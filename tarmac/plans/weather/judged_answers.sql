-- Each recorded answer with its verdict and its hourly arrays, as lists of JSON values.
WITH documents AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS document
    FROM weather_responses
),
arrays AS (
    SELECT
        *,
        list_transform(
            ['time', 'temperature_2m', 'precipitation', 'windspeed_10m', 'cloudcover', 'weathercode'],
            lambda name: CASE WHEN json_type(document, '$.hourly.' || name) = 'ARRAY'
                THEN json_extract(json_extract(document, '$.hourly.' || name), '$[*]')
            END
        ) AS series
    FROM documents
)
SELECT
    response_id, airport_code, start_date, end_date, series,
    CASE
        WHEN len(list_filter(series, lambda items: len(items) = len(series[1]))) = 6
            AND len(list_filter(series[1], lambda stamp:
                regexp_full_match(stamp ->> '$', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d')
                AND try_cast(left(stamp ->> '$', 10) AS DATE) >= DATE '0001-01-01'
            )) = len(series[1])
            AND len(list_filter(flatten(series[2:]), lambda item:
                NOT regexp_full_match(item::VARCHAR, 'null|-?\d.*')
            )) = 0
            THEN 'ok'
        WHEN json_type(document) = 'OBJECT'
            AND coalesce(json_extract(document, '$.hourly')::VARCHAR, 'null') IN ('null', '{}')
            THEN 'no_data'
        WHEN http_status = 429 THEN 'rate_limited'
        ELSE 'error'
    END AS verdict
FROM arrays
