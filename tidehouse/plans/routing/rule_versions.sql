WITH {{rules}}
SELECT phase, seq, source_table, operate_type, sink_type, sink_table, sink_columns, key_column,
       usable, valid_from, valid_to
FROM versions
