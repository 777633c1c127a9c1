WITH {{changes}}
SELECT line.record_id AS detail_id, line.order_id, line.sku_id, line.quantity,
       line.line_amount AS amount, placed.user_id, placed.ts AS order_ts,
       tier, province, brand, dim_category.title AS category_title
FROM line_records AS line
JOIN order_records AS placed ON placed.record_id = line.order_id
LEFT JOIN dim_user ON dim_user.id = placed.user_id
LEFT JOIN dim_area ON dim_area.id = placed.area_id
LEFT JOIN dim_sku ON dim_sku.id = line.sku_id
LEFT JOIN dim_category ON dim_category.id = category_id
