WITH {{changes}}, {{rules}}, {{routing}}
SELECT parked.seq, parked.source_table, parked.operation,
       if(later.usable, 'released', 'waiting') AS status, later.valid_from AS released_at,
       later.sink_type, later.sink_table,
       CASE WHEN later.usable THEN
           array_to_string(list_sort(list_intersect(json_keys(data), later.listed)), ',')
       END AS kept_names
FROM routed AS parked
LEFT JOIN versions AS later
  ON later.source_table = parked.source_table AND later.operation = parked.operation
 AND later.usable AND later.valid_from > arrived_at
 AND later.valid_to IS DISTINCT FROM later.valid_from
WHERE parked.usable IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY parked.seq ORDER BY later.valid_from) = 1
