WITH {{logs}},
top AS (SELECT seq, key, value, type FROM log_documents, json_each(doc)),
objects AS (
    SELECT seq, key || '.' AS prefix, value AS node FROM top
    UNION ALL
    SELECT seq, key || '[].', unnest(json_extract(value, '$[*]')) FROM top
),
paths AS (
    SELECT seq, key AS field_path, type FROM top
    UNION ALL
    SELECT seq, prefix || key, type FROM objects, json_each(node) WHERE json_type(node) = 'OBJECT'
)
SELECT field_path,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(DISTINCT seq) AS logs,
       count(DISTINCT seq) / (SELECT count(doc) FROM log_documents) AS share,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM paths JOIN log_documents USING (seq)
GROUP BY 1, 2
