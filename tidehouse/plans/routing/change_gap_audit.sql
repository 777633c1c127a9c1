WITH {{changes}},
distinct_changes AS (SELECT * FROM row_changes QUALIFY seq = min(seq) OVER (PARTITION BY payload)),
said AS (SELECT * FROM distinct_changes JOIN data_fields USING (seq)),
replaced AS (
    SELECT seq, source_table, record_id, old.key AS field, old.value ->> '$' AS old_text
    FROM distinct_changes, json_each(doc, '$.old') AS old
    WHERE operation = 'update' AND json_type(doc, '$.old') = 'OBJECT'
)
SELECT replaced.seq, field, source_table, record_id, said.seq AS prior_seq,
       said.content AS prior_text, old_text
FROM replaced JOIN said USING (source_table, record_id, field)
WHERE said.seq < replaced.seq
QUALIFY said.seq = max(said.seq) OVER (PARTITION BY replaced.seq, field)
    AND said.content IS DISTINCT FROM old_text
