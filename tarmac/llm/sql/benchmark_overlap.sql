-- The words of each text that lie inside 13 consecutive words of a benchmark item, or inside a whole shorter item.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
), split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), item_windows AS (
    SELECT item_id, least(len(words), 13) AS width,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split WHERE NOT is_item
), onward AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next_words
    FROM words
), places AS (
    SELECT doc_id, width, place, array_to_string(next_words[1:width], ' ') AS phrase
    FROM onward, (SELECT DISTINCT width FROM item_windows)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word_no
    FROM places JOIN item_windows USING (width, phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS words_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(words_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
