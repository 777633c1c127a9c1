WITH {{changes}}
SELECT seq, source_table, operation, change_type FROM changes
