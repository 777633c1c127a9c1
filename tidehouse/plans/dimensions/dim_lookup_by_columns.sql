WITH {{changes}},
wishes AS (
    SELECT record_id AS wish_id, data ->> 'brand' AS brand, data ->> 'model' AS model
    FROM records
    WHERE source_table = 'wish_info'
)
SELECT wish_id, brand, model, id AS sku_id, title, colour
FROM wishes LEFT JOIN dim_sku USING (brand, model)
QUALIFY row_number() OVER (PARTITION BY wish_id ORDER BY id) = 1
