WITH {{logs}}, {{changes}},
users AS (
    SELECT id AS user_id FROM dim_user UNION SELECT uid FROM logs UNION SELECT user_id FROM order_records
),
owned AS (
    SELECT orders.user_id, records.source_table, records.amount, dim_sku.brand
    FROM records
    JOIN order_records AS orders ON orders.record_id = records.order_id
    LEFT JOIN dim_sku ON dim_sku.id = records.sku_id
)
SELECT user_id, (SELECT tier FROM dim_user WHERE id = users.user_id) AS tier,
       (SELECT count(DISTINCT mid) FROM logs WHERE uid = users.user_id) AS devices,
       (SELECT count(DISTINCT day) FROM logs WHERE uid = users.user_id) AS active_days,
       count(record_id) AS orders, coalesce(sum(total), 0)::DECIMAL(38, 2) AS spent,
       min(ts) AS first_order_ts, max(ts) AS last_order_ts,
       (SELECT coalesce(sum(amount), 0)::DECIMAL(38, 2) FROM owned
        WHERE owned.user_id = users.user_id AND source_table = 'refund_info') AS refunded,
       (SELECT brand FROM owned
        WHERE owned.user_id = users.user_id AND source_table = 'order_detail' AND brand IS NOT NULL
        GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 1) AS top_brand
FROM users LEFT JOIN order_records USING (user_id)
WHERE user_id <> ''
GROUP BY users.user_id
