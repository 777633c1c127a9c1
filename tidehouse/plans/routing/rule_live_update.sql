WITH {{changes}}, {{rules}}, {{routing}}
SELECT seq, source_table, operation, sink_table, valid_from FROM routed WHERE usable IS NOT NULL
