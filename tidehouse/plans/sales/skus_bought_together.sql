WITH {{changes}},
members AS (
    SELECT order_id, sku_id, count(*) OVER (PARTITION BY sku_id) AS baskets
    FROM line_records
    WHERE order_id IS NOT NULL AND sku_id IS NOT NULL
    GROUP BY order_id, sku_id
)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) / a.baskets * (SELECT count(DISTINCT order_id) FROM members) / b.baskets AS lift
FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
GROUP BY sku_a, sku_b, baskets_a, baskets_b
HAVING count(*) >= 2
