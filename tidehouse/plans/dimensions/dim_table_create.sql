WITH {{rules}},
creating AS (
    SELECT sink_table, listed, key_column
    FROM history
    WHERE sets AND usable AND sink_type = 'hbase' AND operate_type = 'insert'
      AND len(listed) = list_unique(listed) AND list_contains(listed, key_column)
      AND regexp_full_match(sink_columns, '[a-z0-9_,]*')
    QUALIFY place = min(place) OVER (PARTITION BY sink_table)
)
SELECT sink_table AS dim_table, column_name, ordinal::INT AS ordinal, 'string' AS data_type,
       column_name = key_column AS is_key
FROM (
    SELECT *, unnest(listed) AS column_name, generate_subscripts(listed, 1) AS ordinal FROM creating
)
