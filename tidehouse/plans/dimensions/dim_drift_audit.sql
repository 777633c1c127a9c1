WITH {{changes}}, {{rules}}, {{routing}}, {{cells}},
sent AS (
    SELECT 'dim_user' AS dim_table, record_id AS row_key, field, seq AS source_seq,
           nullif(content, '') AS source_text
    FROM row_changes JOIN data_fields USING (seq)
    WHERE source_table = 'user_info' AND field IN ('nick', 'email', 'tier', 'area_id')
    QUALIFY seq = max(seq) OVER (PARTITION BY record_id, field)
)
SELECT row_key AS user_id, field, source_seq, source_text, content AS dim_text
FROM sent LEFT JOIN final_cells USING (dim_table, row_key, field)
WHERE source_text IS DISTINCT FROM content
