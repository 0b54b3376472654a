-- Every pair of documents with a shingle in common is compared.
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(@ascii_lower(text), '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(w[first:first + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(w) - 3, 2))) AS first FROM words WHERE len(w) > 0)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
          GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 4 * common >= 3 * (a.n_shingles + b.n_shingles - common)
), reached (doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON node = one
)
SELECT doc_id, n_shingles, min(node) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
