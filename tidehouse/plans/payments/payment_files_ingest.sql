WITH {{payments}},
judged AS (
    SELECT *, CASE WHEN short THEN 'too_few_fields'
                   WHEN feed = 'order_log' AND user_id IS NULL THEN 'bad_user_id'
                   WHEN ts IS NULL THEN 'bad_ts'
                   WHEN tx_id IS NULL AND (feed = 'receipt_log' OR action = 'pay') THEN 'no_tx_id'
                   ELSE 'ok' END AS status
    FROM split_lines
)
SELECT feed, seq, status, user_id, action, tx_id, channel, epoch_ms(ts * 1000) AS event_time
FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT feed, seq, status FROM judged WHERE status <> 'ok'
