WITH {{changes}}, {{rules}}, {{routing}}
SELECT seq,
       CASE WHEN sent.doc IS NULL THEN 'not_object'
            WHEN routed.doc IS NULL THEN 'filtered'
            WHEN usable IS NULL THEN 'unrouted'
            WHEN NOT usable THEN 'bad_rule'
            WHEN sink_type = 'kafka' THEN 'fact'
            WHEN row_key IS NULL THEN 'no_key' ELSE 'dimension' END AS fate,
       source_table, routed.operation, sink_table, row_key
FROM change_documents AS sent LEFT JOIN routed USING (seq) LEFT JOIN writes USING (seq)
