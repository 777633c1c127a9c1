WITH {{changes}}, {{rules}}, {{routing}}, {{cells}},
needed AS (
    SELECT seq, 'dim_user' AS dim_table, user_id AS row_key FROM order_records
    UNION ALL SELECT seq, 'dim_area', area_id FROM order_records
    UNION ALL SELECT seq, 'dim_coupon', data ->> 'coupon_code' FROM order_records
    UNION ALL SELECT seq, 'dim_sku', sku_id FROM line_records
),
filled AS (SELECT dim_table, row_key, min(seq) AS filled_seq FROM writes GROUP BY ALL)
SELECT dim_table, row_key, count(*) AS missed_records, min(seq) AS first_missed_seq, filled_seq
FROM needed
ANTI JOIN stored_rows USING (dim_table, row_key)
LEFT JOIN filled USING (dim_table, row_key)
WHERE row_key <> '' AND (filled_seq IS NULL OR filled_seq >= seq)
GROUP BY ALL
