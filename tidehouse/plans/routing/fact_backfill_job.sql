WITH {{changes}}, {{rules}}
SELECT changes.seq, sink_table AS topic, max(content) FILTER (field = 'id') AS record_id,
       coalesce(string_agg(field, ',' ORDER BY field), '') AS field_names,
       concat('{', string_agg(to_json(field) || ':' || value, ',' ORDER BY field), '}') AS message
FROM changes
JOIN current_rules USING (source_table, operation)
LEFT JOIN data_fields
  ON data_fields.seq = changes.seq AND list_contains(listed, field) AND content IS NOT NULL
WHERE usable AND sink_type = 'kafka'
GROUP BY ALL
