WITH {{changes}}
SELECT seq, doc ->> 'database' AS db_name, source_table, change_type,
       epoch_ms(ts * 1000) AS commit_time, doc ->> '$.data.id' AS record_id
FROM change_fields
WHERE doc IS NOT NULL AND arrived_at >= TIMESTAMP '2025-03-10 00:00:00'
