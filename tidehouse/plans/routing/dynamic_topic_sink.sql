WITH {{changes}}, {{rules}}, {{routing}}
SELECT routed.sink_table AS topic, routed.seq,
       concat('{', string_agg(to_json(field) || ':' || value, ',' ORDER BY field), '}') AS message
FROM routed LEFT JOIN kept ON kept.seq = routed.seq AND content IS NOT NULL
WHERE usable AND routed.sink_type = 'kafka'
GROUP BY ALL
