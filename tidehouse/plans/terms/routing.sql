-- Changes with their rule in force, and what it keeps of them. Needs `changes` and `rules`.
routed AS (
    SELECT changes.*, sink_type, sink_table, listed, key_column, usable, valid_from
    FROM changes
    LEFT JOIN versions
      ON versions.source_table = changes.source_table AND versions.operation = changes.operation
     AND arrived_at >= coalesce(valid_from, '-infinity')
     AND arrived_at < coalesce(valid_to, 'infinity')
),
kept AS (
    SELECT seq, sink_type, sink_table, key_column, field, value, content
    FROM routed JOIN data_fields USING (seq)
    WHERE usable AND list_contains(listed, field)
),
writes AS (
    SELECT seq, arrived_at, operation, kept.sink_table AS dim_table, content AS row_key
    FROM kept JOIN routed USING (seq)
    WHERE kept.sink_type = 'hbase' AND field = kept.key_column AND content <> ''
)
