-- Each study flight's delay bracket.
-- Uses: study_flights
SELECT
    row_id,
    CASE WHEN delay_minutes < 15 THEN 0 WHEN delay_minutes < 45 THEN 1 WHEN delay_minutes < 120 THEN 2 ELSE 3 END
        AS delay_bracket
FROM study_flights
