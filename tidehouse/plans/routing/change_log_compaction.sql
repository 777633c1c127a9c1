WITH {{changes}}
SELECT source_table, record_id, seq, operation, ts AS commit_ts,
       count(*) OVER (PARTITION BY source_table, record_id) AS changes, payload
FROM row_changes
QUALIFY row_number() OVER (
    PARTITION BY source_table, record_id ORDER BY ts DESC NULLS LAST, seq DESC
) = 1
