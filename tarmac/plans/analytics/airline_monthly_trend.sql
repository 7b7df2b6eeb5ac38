-- Each airline's monthly delay rate and rank, beside its earlier rates.
-- Uses: study_flights
WITH months AS (
    SELECT
        airline_code, year, month,
        count(*) AS total_flights,
        sum(is_delayed)::BIGINT AS delayed_flights,
        delayed_flights / total_flights AS delay_rate,
        make_date(year, month, 1) AS first_day
    FROM study_flights
    GROUP BY airline_code, year, month
)
SELECT
    m.* EXCLUDE (first_day),
    (rank() OVER (PARTITION BY m.first_day ORDER BY m.delay_rate))::INT AS month_rank,
    last_month.delay_rate AS prev_month_rate,
    last_year.delay_rate AS prev_year_rate,
    sum(m.delayed_flights) OVER so_far / sum(m.total_flights) OVER so_far AS year_to_date_rate
FROM months m
LEFT JOIN months last_month
    ON last_month.airline_code = m.airline_code AND last_month.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months last_year
    ON last_year.airline_code = m.airline_code AND last_year.first_day = m.first_day - INTERVAL 1 YEAR
WINDOW so_far AS (PARTITION BY m.airline_code, m.year ORDER BY m.month)
