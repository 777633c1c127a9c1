WITH {{rules}},
envelopes AS (
    SELECT *, CASE WHEN op IN ('c', 'r', 'u') THEN after_rule
                   WHEN op = 'd' THEN before_rule END AS image
    FROM rule_log
)
SELECT 'change' AS phase, seq, origin.db AS db_name, origin.tbl AS table_name,
       CASE WHEN image IS NULL THEN 'rejected' WHEN op = 'u' THEN 'update'
            WHEN op = 'd' THEN 'delete' ELSE 'insert' END AS change_type,
       image.*
FROM envelopes
UNION ALL BY NAME
SELECT 'snapshot' AS phase, 'insert' AS change_type, * FROM route_rules
