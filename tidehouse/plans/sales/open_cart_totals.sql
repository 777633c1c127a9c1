WITH {{changes}}, {{rules}}, {{routing}}, {{cells}},
open_lines AS (
    SELECT data ->> 'user_id' AS user_id, data ->> 'sku_id' AS sku_id,
           try_cast(regexp_extract(data ->> 'quantity', '^[0-9]{1,9}$') AS BIGINT) AS quantity
    FROM row_changes
    WHERE source_table = 'cart_info'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ts DESC NULLS LAST, seq DESC) = 1
        AND operation <> 'delete'
),
products AS (
    SELECT row_key AS sku_id, max(content) FILTER (field = 'category_id') AS category_id,
           try_cast(regexp_extract(max(content) FILTER (field = 'price'),
                                   '^-?[0-9]{1,9}(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)) AS price
    FROM final_cells
    WHERE dim_table = 'dim_sku'
    GROUP BY row_key
)
SELECT category_id, count(*) AS cart_lines, count(DISTINCT user_id) AS users,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * price), 0)::DECIMAL(38, 2) AS cart_value
FROM open_lines LEFT JOIN products USING (sku_id)
GROUP BY category_id
