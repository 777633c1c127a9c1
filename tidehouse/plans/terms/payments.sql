-- The order and receipt lines, their watermarks, and the payments and receipts among them.
split_lines AS (
    SELECT 'order_log' AS feed, seq, string_split(line, ',') AS part, len(part) < 4 AS short,
           try_cast(regexp_extract(part[1], '^-?[0-9]{1,18}$') AS BIGINT) AS user_id,
           nullif(part[2], '') AS action, nullif(part[3], '') AS tx_id,
           try_cast(regexp_extract(part[4], '^[0-9]{1,10}$') AS BIGINT) AS ts
    FROM order_log
    UNION ALL BY NAME
    SELECT 'receipt_log' AS feed, seq, string_split(line, ',') AS part, len(part) < 3 AS short,
           nullif(part[1], '') AS tx_id, nullif(part[2], '') AS channel,
           try_cast(regexp_extract(part[3], '^[0-9]{1,10}$') AS BIGINT) AS ts
    FROM receipt_log
),
valid_lines AS (
    SELECT *, max(ts) OVER earlier - 1 AS watermark_ts, coalesce(ts < watermark_ts, false) AS late
    FROM split_lines
    WHERE ts IS NOT NULL AND (feed = 'receipt_log' OR user_id IS NOT NULL)
    WINDOW earlier AS (
        PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
payment_events AS (
    SELECT if(feed = 'order_log', 'pay', 'receipt') AS side, seq, tx_id, ts, user_id, channel, late
    FROM valid_lines
    WHERE tx_id IS NOT NULL AND (feed = 'receipt_log' OR action = 'pay')
),
pays AS (SELECT * FROM payment_events WHERE side = 'pay'),
receipts AS (SELECT * FROM payment_events WHERE side = 'receipt'),
same_transaction AS (
    SELECT tx_id, pays.seq AS pay_seq, pays.user_id, pays.ts AS pay_ts,
           receipts.seq AS receipt_seq, receipts.channel, receipts.ts AS receipt_ts,
           receipts.ts - pays.ts AS gap_s, pays.late OR receipts.late AS missed_live
    FROM pays JOIN receipts USING (tx_id)
)
