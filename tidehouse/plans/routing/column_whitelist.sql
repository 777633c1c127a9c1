WITH {{changes}}, {{rules}}, {{routing}}
SELECT seq, field, content FROM kept
