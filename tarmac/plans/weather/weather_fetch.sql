-- How each request ends after at most three attempts, and the seconds spent waiting between them.
-- Uses: judged_answers
WITH answers AS (
    SELECT
        *, row_number() OVER (PARTITION BY airport_code, start_date, end_date ORDER BY response_id) AS attempt
    FROM judged_answers
),
attempts_made AS (
    SELECT *
    FROM (SELECT DISTINCT airport_code, start_date, end_date, unnest([1, 2, 3]) AS attempt FROM answers)
    LEFT JOIN answers USING (airport_code, start_date, end_date, attempt)
    QUALIFY attempt <= min(CASE WHEN verdict IN ('ok', 'no_data') THEN attempt ELSE 3 END)
        OVER (PARTITION BY airport_code, start_date, end_date)
)
SELECT
    airport_code, start_date, end_date,
    coalesce(max(verdict) FILTER (verdict IN ('ok', 'no_data')), 'failed') AS outcome,
    count(*)::INT AS attempts,
    sum(CASE
        WHEN verdict = 'rate_limited' THEN 60 * attempt
        WHEN verdict IN ('ok', 'no_data') OR attempt = 3 THEN 0
        ELSE 30
    END)::INT AS wait_seconds,
    max(response_id) FILTER (verdict = 'ok') AS response_id,
    coalesce(max(len(series[1])) FILTER (verdict = 'ok'), 0)::INT AS hour_count
FROM attempts_made
GROUP BY airport_code, start_date, end_date
