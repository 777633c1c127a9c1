WITH {{changes}}, {{payments}},
entries AS (
    SELECT DISTINCT side, tx_id, ts, user_id, channel FROM payment_events
    UNION ALL BY NAME
    SELECT 'booking' AS side, data ->> 'tx_id' AS tx_id, data ->> 'channel' AS channel, amount
    FROM records WHERE source_table = 'payment_info'
),
ledger AS (
    SELECT tx_id, count(*) FILTER (side = 'booking') AS bookings, sum(amount) AS booked_amount,
           count(*) FILTER (side = 'pay') AS payments,
           count(*) FILTER (side = 'receipt') AS receipts,
           min(channel) FILTER (side = 'booking')
               IS DISTINCT FROM min(channel) FILTER (side = 'receipt') AS differs
    FROM entries WHERE tx_id <> '' GROUP BY tx_id
)
SELECT tx_id,
       CASE WHEN bookings = 0 THEN 'not_booked' WHEN receipts = 0 THEN 'not_received'
            WHEN payments = 0 THEN 'no_pay_event'
            WHEN bookings + payments + receipts > 3 THEN 'repeated'
            WHEN differs THEN 'channel_differs' ELSE 'agreed' END AS status,
       bookings, booked_amount, payments, receipts
FROM ledger
