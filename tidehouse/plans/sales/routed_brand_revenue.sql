WITH {{changes}}, {{rules}}, {{routing}}, {{cells}},
messages AS (
    SELECT seq, sink_table = 'dwd_order_detail' AS is_line, map(list(field), list(content)) AS sent
    FROM kept
    WHERE sink_type = 'kafka' AND sink_table IN ('dwd_order_detail', 'dwd_order', 'dwd_order_v2')
    GROUP BY ALL
),
facts AS (
    SELECT is_line, sent['id'] AS id, sent['order_id'] AS order_id, sent['sku_id'] AS sku_id,
           sent['user_id'] AS user_id,
           try_cast(regexp_extract(sent['quantity'], '^[0-9]{1,9}$') AS BIGINT) AS quantity,
           try_cast(regexp_extract(sent['unit_price'], '^-?[0-9]{1,9}(\.[0-9]{1,2})?$')
                    AS DECIMAL(18, 2)) AS unit_price
    FROM messages
    WHERE id <> ''
    QUALIFY seq = min(seq) OVER (PARTITION BY is_line, id)
)
SELECT brands.content AS brand, tiers.content AS tier, count(*) AS order_lines,
       count(DISTINCT line.order_id) AS orders, coalesce(sum(line.quantity), 0)::BIGINT AS units,
       coalesce(sum(line.quantity * line.unit_price), 0) AS revenue
FROM facts AS line
LEFT JOIN facts AS placed ON NOT placed.is_line AND placed.id = line.order_id
LEFT JOIN final_cells AS brands
  ON brands.dim_table = 'dim_sku' AND brands.field = 'brand' AND brands.row_key = line.sku_id
LEFT JOIN final_cells AS tiers
  ON tiers.dim_table = 'dim_user' AND tiers.field = 'tier' AND tiers.row_key = placed.user_id
WHERE line.is_line
GROUP BY ALL
