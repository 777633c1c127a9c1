WITH {{changes}}, {{rules}}, {{routing}},
names AS (
    SELECT seq, source_table, operation, sink_table, listed, json_keys(data) AS sent,
           unnest(list_distinct(json_keys(data) || listed)) AS field
    FROM routed
    WHERE usable
),
marked AS (
    SELECT *, list_contains(sent, field) AS is_sent, list_contains(listed, field) AS is_listed
    FROM names LEFT JOIN data_fields USING (seq, field)
)
SELECT source_table, operation, sink_table, field,
       count(*) FILTER (is_sent AND is_listed) AS kept,
       count(*) FILTER (is_sent AND is_listed AND content IS NULL) AS kept_null,
       count(*) FILTER (NOT is_listed) AS dropped,
       count(*) FILTER (NOT is_sent) AS missing
FROM marked
GROUP BY ALL
