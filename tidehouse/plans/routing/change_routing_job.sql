WITH {{changes}}, {{rules}}, {{routing}}, {{cells}}
SELECT sink_type, sink_table, seq::VARCHAR AS row_key, field, content
FROM kept
WHERE sink_type = 'kafka' AND content IS NOT NULL
UNION ALL
SELECT 'hbase', * FROM final_cells
