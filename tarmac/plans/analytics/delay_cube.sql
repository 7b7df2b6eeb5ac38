-- Punctuality with every subtotal by year, airline and origin state.
-- Uses: study_flights, clean_airports
SELECT
    grouping(year, airline_code, state)::INT AS total_level,
    year, airline_code, state,
    count(*) AS total_flights,
    sum(is_delayed)::BIGINT AS delayed_flights,
    delayed_flights / total_flights AS delay_rate,
    sum(delay_minutes) AS total_delay_minutes,
    count(DISTINCT (origin, dest)) AS routes
FROM study_flights LEFT JOIN clean_airports ON airport_code = origin
GROUP BY CUBE (year, airline_code, state)
HAVING count(*) > 0
