-- One reading per array position of each usable answer.
-- Uses: judged_answers
WITH hours AS (
    SELECT
        response_id, airport_code,
        unnest(range(len(series[1]))) AS position,
        unnest(list_zip(series[1], series[2], series[3], series[4], series[5], series[6])) AS reading
    FROM judged_answers
    WHERE verdict = 'ok'
)
SELECT
    response_id,
    position::INT AS hour_index,
    airport_code,
    strptime(reading[1] ->> '$', '%Y-%m-%dT%H:%M')::DATE AS fl_date,
    hour(strptime(reading[1] ->> '$', '%Y-%m-%dT%H:%M'))::INT AS dep_hour,
    reading[2]::DOUBLE AS temperature,
    reading[3]::DOUBLE AS precipitation,
    reading[4]::DOUBLE AS windspeed,
    reading[5]::DOUBLE AS cloudcover,
    reading[6]::DOUBLE AS weathercode
FROM hours
