WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), items AS (
    SELECT id, words, least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT id, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items
), document_windows AS (
    SELECT n, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM items) WHERE NOT is_item
), hits AS (
    SELECT n, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(id::VARCHAR))) AS ids
    FROM (SELECT n, id, unnest(range(start, start + width)) AS word
        FROM document_windows JOIN item_windows USING (passage))
    GROUP BY n
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items, sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (n)
WHERE NOT is_item
