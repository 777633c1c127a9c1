WITH {{changes}}, {{rules}}, {{routing}},
compared AS (
    SELECT source_table, operation, record_id, arrived_at,
           if(past.usable, past.sink_type || ':' || past.sink_table, 'none') AS then_sink,
           if(today.usable, today.sink_type || ':' || today.sink_table, 'none') AS now_sink,
           list_sort(list_intersect(json_keys(data), past.listed)) AS then_names,
           list_sort(list_intersect(json_keys(data), today.listed)) AS now_names
    FROM routed AS past LEFT JOIN current_rules AS today USING (source_table, operation)
)
SELECT source_table, operation, then_sink, now_sink, count(*) AS changes,
       count(DISTINCT record_id) AS record_ids,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM compared
WHERE then_sink <> now_sink OR (now_sink <> 'none' AND then_names <> now_names)
GROUP BY ALL
