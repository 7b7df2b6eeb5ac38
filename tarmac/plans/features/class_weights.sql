-- Weights that balance the two delay classes and the four brackets.
-- Uses: flight_brackets
SELECT
    row_id, is_delayed, delay_bracket,
    CASE WHEN is_delayed = 0 THEN 1 ELSE sum(1 - is_delayed) OVER () / sum(is_delayed) OVER () END
        AS binary_weight,
    count(*) OVER () / (count(DISTINCT delay_bracket) OVER () * count(*) OVER (PARTITION BY delay_bracket))
        AS bracket_weight
FROM study_flights JOIN flight_brackets USING (row_id)
