WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, CASE WHEN len(words) = 0 THEN [] ELSE list_distinct(
               [array_to_string(words[start:start + 4], ' ')
                FOR start IN generate_series(1, greatest(len(words) - 4, 1))]) END AS shingles
    FROM worded
), members AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reachable(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON links.doc_id = reachable.other_id
)
SELECT doc_id, len(shingles) AS n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id, len(shingles)
