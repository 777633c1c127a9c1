WITH {{changes}}
SELECT record_id AS detail_id, order_id, sku_id, id IS NOT NULL AS found,
       title, brand, category_id, price
FROM line_records LEFT JOIN dim_sku ON id = sku_id
