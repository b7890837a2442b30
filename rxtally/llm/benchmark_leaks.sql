WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item_id, unnest(range(d.place, d.place + d.width)) AS place
    FROM phrases d JOIN phrases i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item
), per_document AS (
    SELECT id, count(DISTINCT place) AS n_hit, list(DISTINCT item_id ORDER BY item_id) AS item_ids,
           count(DISTINCT place - nth) AS n_spans
    FROM (SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY place) AS nth FROM hits)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated, coalesce(n_spans, 0) AS n_spans
FROM texts LEFT JOIN per_document USING (id)
WHERE NOT is_item
