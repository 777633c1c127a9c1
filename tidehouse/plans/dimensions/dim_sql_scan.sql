SELECT sku.id AS sku_id, sku.title, sku.brand, try_cast(sku.price AS DECIMAL(18, 2)) AS price,
       category.title AS category_title, parent.title AS parent_title
FROM dim_sku AS sku
LEFT JOIN dim_category AS category ON category.id = sku.category_id
LEFT JOIN dim_category AS parent ON parent.id = category.parent_id
WHERE regexp_full_match(sku.price, '-?[0-9]{1,9}(\.[0-9]{1,2})?')
  AND try_cast(sku.price AS DECIMAL(18, 2)) >= 100
