WITH {{logs}}
SELECT seq,
       CASE WHEN sent.doc IS NULL THEN 'not_object'
            WHEN sent.mid IS NULL THEN 'no_mid'
            WHEN logs.mid IS NULL THEN 'claim_without_ts'
            WHEN logs.is_start THEN 'start' ELSE 'page' END AS status,
       logs.mid, logs.uid, logs.is_new, logs.ts, logs.page_id,
       len(logs.displays)::INT AS display_count,
       array_to_string(list_sort(list_filter(
           json_keys(logs.doc),
           lambda name: name NOT IN ('common', 'ts', 'start', 'page', 'displays')
       )), ',') AS extra_keys
FROM log_fields AS sent LEFT JOIN logs USING (seq)
