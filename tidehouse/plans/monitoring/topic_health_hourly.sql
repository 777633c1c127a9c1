WITH {{logs}}, {{changes}},
messages AS (
    SELECT 'app_logs' AS feed, sent.*, logs.doc IS NOT NULL AS valid,
           epoch_us(sent.arrived_at) // 1000 - ts AS lag_ms
    FROM log_documents AS sent LEFT JOIN logs USING (seq)
    UNION ALL
    SELECT 'db_changes', sent.*, changes.doc IS NOT NULL,
           epoch_us(sent.arrived_at) // 1000 - ts * 1000
    FROM change_documents AS sent LEFT JOIN changes USING (seq)
)
SELECT feed, date_trunc('hour', arrived_at) AS hour_start, count(*) AS messages,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (NOT valid) AS invalid, count(*) FILTER (valid AND repeated) AS resent,
       count(*) FILTER (lag_ms > 60000) AS late, count(*) FILTER (lag_ms < 0) AS ahead,
       max(lag_ms) AS max_lag_ms
FROM (SELECT *, seq > min(seq) OVER (PARTITION BY feed, payload) AS repeated FROM messages)
GROUP BY ALL
