WITH {{logs}}, {{changes}},
closed AS (
    SELECT record_id FROM row_changes
    WHERE source_table = 'user_info'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ts DESC NULLS LAST, seq DESC) = 1
        AND operation = 'delete'
),
owners(table_name, row_key, user_id) AS (
    SELECT 'dim_user', id, id FROM dim_user
    UNION ALL SELECT 'order_log', seq::VARCHAR, split_part(line, ',', 1) FROM order_log
    UNION ALL SELECT 'app_logs', seq::VARCHAR, uid FROM log_fields
    UNION ALL
    SELECT 'db_changes', changes.seq::VARCHAR, coalesce(
        if(changes.source_table = 'user_info', changes.data ->> 'id', changes.data ->> 'user_id'),
        orders.user_id)
    FROM changes
    LEFT JOIN order_records AS orders ON orders.record_id =
        if(changes.source_table = 'order_info', changes.data ->> 'id', changes.data ->> 'order_id')
)
SELECT * FROM owners WHERE user_id IN (FROM closed)
