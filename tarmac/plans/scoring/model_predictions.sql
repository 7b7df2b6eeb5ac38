-- Predicted beside actual outcomes, rounded and labelled.
-- Uses: batch_score
WITH labels (bracket, label) AS (
    VALUES
        (0, 'On Time'), (1, 'Short Delay (15-45 min)'), (2, 'Medium Delay (45-120 min)'),
        (3, 'Long Delay (120+ min)')
)
SELECT
    row_id, fl_date, airline, origin, dest, dep_hour, month, year, is_holiday,
    round_even(dep_delay * 100, 0) / 100 AS dep_delay,
    is_delayed,
    round_even(delay_minutes * 100, 0) / 100 AS delay_minutes,
    is_delayed_predicted,
    round_even(delay_prob * 10000, 0) / 10000 AS delay_prob,
    bracket_predicted,
    predicted.label AS bracket_label,
    delay_bracket AS bracket_actual,
    actual.label AS bracket_actual_label,
    temperature, precipitation, windspeed, is_severe_weather
FROM feature_matrix
JOIN flight_weather USING (row_id)
JOIN flight_brackets USING (row_id)
JOIN batch_score USING (row_id)
JOIN labels predicted ON predicted.bracket = bracket_predicted
JOIN labels actual ON actual.bracket = delay_bracket
