WITH {{changes}}, {{rules}}, {{routing}}
SELECT seq, source_table, operation, if(sink_type = 'kafka', 'fact', 'dimension') AS output,
       sink_table
FROM routed
WHERE usable
