WITH {{changes}}
SELECT seq, source_table, record_id FROM changes
