-- Airline and route delay rates over strictly earlier days.
-- Uses: study_flights
SELECT
    row_id,
    count(*) OVER airline_past AS airline_past_flights,
    coalesce(avg(is_delayed) OVER airline_past, avg(is_delayed) OVER whole_past) AS airline_delay_rate,
    count(*) OVER route_past AS route_past_flights,
    coalesce(avg(is_delayed) OVER route_past, avg(is_delayed) OVER whole_past) AS route_delay_rate
FROM (SELECT *, fl_date - DATE '1970-01-01' AS day FROM study_flights)
WINDOW
    whole_past AS (ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    airline_past AS (PARTITION BY airline_code ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    route_past AS (PARTITION BY origin, dest ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
