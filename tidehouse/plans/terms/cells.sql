-- Every value that a dimension cell has had; stored values come first. Needs `routing`.
stored_rows AS (
    SELECT 'dim_user' AS dim_table, id AS row_key, * FROM dim_user
    UNION ALL BY NAME SELECT 'dim_sku' AS dim_table, id AS row_key, * FROM dim_sku
    UNION ALL BY NAME SELECT 'dim_category' AS dim_table, id AS row_key, * FROM dim_category
    UNION ALL BY NAME SELECT 'dim_area' AS dim_table, id AS row_key, * FROM dim_area
),
cell_values AS (
    SELECT dim_table, row_key, field, nullif(content, '') AS content,
           -9223372036854775807 AS seq
    FROM (
        UNPIVOT stored_rows ON COLUMNS(* EXCLUDE (dim_table, row_key)) INTO NAME field VALUE content
    )
    UNION ALL
    SELECT dim_table, row_key, field, nullif(content, ''), seq FROM writes JOIN kept USING (seq)
),
final_cells AS (
    SELECT dim_table, row_key, field, content
    FROM cell_values
    QUALIFY seq = max(seq) OVER (PARTITION BY dim_table, row_key, field) AND content IS NOT NULL
)
