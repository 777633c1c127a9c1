WITH {{changes}}, {{rules}}
SELECT seq, source_table, operation, sink_table, key_column
FROM changes JOIN current_rules USING (source_table, operation)
