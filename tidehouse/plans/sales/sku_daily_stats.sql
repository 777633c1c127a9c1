WITH {{logs}}, {{changes}},
activity AS (
    SELECT day, item AS sku_id, 1 AS shown FROM impressions
    UNION ALL BY NAME SELECT day, item AS sku_id, 1 AS opened FROM detail_views
    UNION ALL BY NAME SELECT day, sku_id, 1 AS added FROM records WHERE source_table = 'cart_info'
    UNION ALL BY NAME SELECT day, sku_id, order_id, quantity, line_amount FROM line_records
    UNION ALL BY NAME SELECT day, sku_id, amount FROM records WHERE source_table = 'refund_info'
)
SELECT day, sku_id, brand, count(shown) AS impressions, count(opened) AS detail_views,
       count(added) AS cart_adds, count(DISTINCT order_id) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_amount), 0) AS revenue,
       coalesce(sum(amount), 0) AS refunded
FROM activity LEFT JOIN dim_sku ON id = sku_id
WHERE day IS NOT NULL AND sku_id IS NOT NULL
GROUP BY ALL
