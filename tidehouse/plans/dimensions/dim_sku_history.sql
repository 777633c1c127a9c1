WITH {{changes}}, {{rules}}, {{routing}}, {{cells}},
product_cells AS (SELECT * FROM cell_values WHERE dim_table = 'dim_sku'),
states AS (
    SELECT DISTINCT row_key, seq, [
        arg_max_null(content, seq) FILTER (field = 'title') OVER so_far,
        arg_max_null(content, seq) FILTER (field = 'category_id') OVER so_far,
        arg_max_null(content, seq) FILTER (field = 'price') OVER so_far
    ] AS tracked
    FROM product_cells
    WINDOW so_far AS (PARTITION BY row_key ORDER BY seq)
),
openings AS (
    SELECT * FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY row_key ORDER BY seq)
)
SELECT openings.row_key AS sku_id, (row_number() OVER ordered)::INT AS version,
       tracked[1] AS title, tracked[2] AS category_id, tracked[3] AS price,
       writes.seq AS from_seq, arrived_at AS valid_from, lead(arrived_at) OVER ordered AS valid_to
FROM openings LEFT JOIN writes ON writes.seq = openings.seq
WINDOW ordered AS (PARTITION BY openings.row_key ORDER BY openings.seq)
