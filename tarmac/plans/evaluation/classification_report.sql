-- Precision, recall and F1 per bracket, their averages and the accuracy.
-- Uses: known_outcomes
WITH brackets AS (
    SELECT
        model_version, bracket,
        count(*) FILTER (bracket_actual = bracket AND bracket_predicted = bracket) AS hits,
        count(*) FILTER (bracket_predicted = bracket) AS predicted,
        count(*) FILTER (bracket_actual = bracket) AS support,
        hits / greatest(predicted, 1) AS precision,
        hits / greatest(support, 1) AS recall,
        2 * hits / greatest(predicted + support, 1) AS f1
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS bracket FROM known_outcomes WHERE has_bracket_score)
    GROUP BY model_version, bracket
)
SELECT
    model_version,
    [
        'On Time (<15 mins)', 'Short Delay (15-45 mins)', 'Medium Delay (45-120 mins)', 'Long Delay (120+ mins)'
    ][bracket + 1] AS label,
    precision, recall, f1, support
FROM brackets
UNION ALL
SELECT
    model_version,
    unnest(['macro avg', 'weighted avg', 'accuracy']),
    unnest([avg(precision), sum(precision * support) / sum(support), sum(hits) / sum(support)]),
    unnest([avg(recall), sum(recall * support) / sum(support), sum(hits) / sum(support)]),
    unnest([avg(f1), sum(f1 * support) / sum(support), sum(hits) / sum(support)]),
    sum(support)::BIGINT
FROM brackets
GROUP BY model_version
