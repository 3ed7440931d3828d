WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
split AS MATERIALIZED (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
item_windows AS MATERIALIZED (
    SELECT id AS item_id, size,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS wording
    FROM (SELECT id, words, least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0)
),
document_words AS (
    SELECT id AS doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split WHERE NOT is_item
),
document_windows AS MATERIALIZED (
    SELECT doc_id, place, word,
           concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w,
                     lead(word, 5) OVER w, lead(word, 6) OVER w, lead(word, 7) OVER w, lead(word, 8) OVER w,
                     lead(word, 9) OVER w) AS ahead
    FROM document_words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
occurrences AS (
    SELECT doc_id, item_id, place, size FROM document_windows JOIN item_windows ON size = 10 AND ahead = wording
    UNION ALL
    SELECT doc_id, item_id, place, size
    FROM document_windows JOIN item_windows
        ON size < 10 AND word = split_part(wording, ' ', 1) AND starts_with(ahead || ' ', wording || ' ')
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place FROM occurrences
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found ON found.doc_id = split.id
WHERE NOT is_item
