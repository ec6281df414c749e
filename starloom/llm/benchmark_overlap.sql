WITH texts AS (
    SELECT row_id, doc_id, NULL AS item_id, text FROM document_words
    UNION ALL SELECT NULL, NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT item_id, words, least(len(words), 10) AS length FROM worded WHERE row_id IS NULL AND len(words) > 0
), item_windows AS (
    SELECT item_id,
        unnest([array_to_string(words[i:i + length - 1], ' ') FOR i IN range(1, len(words) - length + 2)]) AS passage
    FROM items
), places AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded WHERE row_id IS NOT NULL
), document_windows AS (
    SELECT row_id, place, length, string_agg(word, ' ') OVER (
        PARTITION BY row_id, length ORDER BY place ROWS BETWEEN CURRENT ROW AND length - 1 FOLLOWING) AS passage
    FROM places, (SELECT DISTINCT length FROM items)
), hits AS (
    SELECT row_id, item_id, unnest(range(place, place + len(string_split(passage, ' ')))) AS hit
    FROM document_windows JOIN item_windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT row_id, doc_id, len(words) AS n_words FROM worded WHERE row_id IS NOT NULL) LEFT JOIN hits USING (row_id)
GROUP BY row_id, doc_id, n_words
