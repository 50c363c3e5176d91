-- Every window of every item, looked up among all runs of as many words in every document.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text, true FROM benchmark
),
worded AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0),
runs AS (
    SELECT doc_id, item_id, is_item, size,
           unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 10)
),
hits AS (
    SELECT d.doc_id, i.item_id, unnest(range(d.start, d.start + d.size)) AS place
    FROM (FROM runs WHERE NOT is_item) d JOIN (FROM runs WHERE is_item) i USING (phrase)
)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT hits.item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
GROUP BY doc_id
