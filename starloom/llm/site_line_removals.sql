WITH parts AS (
    SELECT row_id, source, string_split(coalesce(text, ''), chr(10)) AS parts FROM document_words
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (SELECT row_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM parts)
), distinct_pages AS (
    SELECT DISTINCT source, list(bare ORDER BY place) AS page
    FROM (SELECT row_id, source, bare, min(place) AS place FROM lines WHERE bare != '' GROUP BY ALL)
    GROUP BY row_id, source
), boilerplate AS (
    SELECT source, bare
    FROM (SELECT source, unnest(page) AS bare, count(*) OVER (PARTITION BY source) AS total FROM distinct_pages)
    GROUP BY source, bare, total HAVING count(*) >= 5 AND count(*) / total > 0.01
), cleaned AS (
    SELECT row_id, count(*) FILTER (l.bare != '') AS n_lines, count(b.bare) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (b.bare IS NULL), '') AS staying
    FROM lines l LEFT JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.bare = b.bare
    GROUP BY row_id
)
SELECT doc_id, source, n_lines, n_removed, CASE WHEN text IS NOT NULL THEN staying END AS text
FROM document_words JOIN cleaned USING (row_id)
