WITH {{changes}}, {{rules}}, {{routing}}, {{cells}}
SELECT record_id AS detail_id, line.seq, sku_id, count(field) > 0 AS found,
       arg_max_null(content, cell.seq) FILTER (field = 'title') AS title,
       arg_max_null(content, cell.seq) FILTER (field = 'category_id') AS category_id,
       arg_max_null(content, cell.seq) FILTER (field = 'price') AS price
FROM line_records AS line
LEFT JOIN cell_values AS cell ON dim_table = 'dim_sku' AND row_key = sku_id AND cell.seq < line.seq
GROUP BY ALL
