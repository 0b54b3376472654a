-- Every stretch of every document is compared with every window of its length.
WITH docs AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(@ascii_lower(text), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(@ascii_lower(text), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM benchmark
), windows AS MATERIALIZED (
    SELECT item_id, least(len(w), 10) AS width, array_to_string(w[first:first + 9], ' ') AS wording
    FROM (SELECT *, unnest(range(1, greatest(len(w) - 8, 2))) AS first FROM items WHERE len(w) > 0)
), stretches AS (
    SELECT doc_id, first, width, array_to_string(w[first:first + width - 1], ' ') AS wording
    FROM (SELECT *, unnest(range(1, len(w) + 1)) AS first FROM docs),
         (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, item_id::TEXT AS item, unnest(range(first, first + width)) AS place
    FROM stretches JOIN windows USING (width, wording)
)
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
