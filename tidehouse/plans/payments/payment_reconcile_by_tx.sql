WITH {{payments}},
paid AS (
    SELECT tx_id, count(DISTINCT (user_id, ts)) AS pay_count,
           if(pay_count = 1, min(user_id), NULL) AS user_id,
           if(pay_count = 1, min(ts), NULL) AS pay_ts
    FROM pays GROUP BY tx_id
),
received AS (
    SELECT tx_id, count(DISTINCT (channel, ts)) AS receipt_count,
           if(receipt_count = 1, min(channel), NULL) AS channel,
           if(receipt_count = 1, min(ts), NULL) AS receipt_ts
    FROM receipts GROUP BY tx_id
)
SELECT tx_id,
       CASE WHEN pay_count > 1 OR receipt_count > 1 THEN 'repeated_key'
            WHEN receipt_count IS NULL THEN 'pay_only'
            WHEN pay_count IS NULL THEN 'receipt_only'
            WHEN receipt_ts - pay_ts BETWEEN -3 AND 5 THEN 'matched'
            ELSE 'out_of_window' END AS status,
       coalesce(pay_count, 0) AS payments, coalesce(receipt_count, 0) AS receipts,
       user_id, pay_ts, channel, receipt_ts
FROM paid FULL JOIN received USING (tx_id)
