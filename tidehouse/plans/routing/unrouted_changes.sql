WITH {{changes}}, {{rules}}, {{routing}}
SELECT seq, source_table, operation, payload FROM routed WHERE usable IS NULL
