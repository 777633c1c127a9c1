-- The rule history in order, and the versions that it gives each rule.
rule_log AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(committed_at)) AS committed_at)
    FROM rule_changes
),
history AS (
    SELECT *, row_number() OVER (ORDER BY committed_at NULLS FIRST, seq, sets) AS place,
           list_filter(string_split(sink_columns, ','), lambda name: name <> '') AS listed,
           coalesce(sink_pk, 'id') AS key_column,
           coalesce(sink_type IN ('kafka', 'hbase') AND sink_columns IS NOT NULL
                    AND regexp_full_match(sink_table, '[a-z0-9_]+'), false) AS usable
    FROM (
        SELECT 'snapshot' AS phase, true AS sets, * FROM route_rules
        UNION ALL BY NAME
        SELECT 'change' AS phase, false AS sets, seq, committed_at, before_rule.*
        FROM rule_log WHERE op IN ('u', 'd')
        UNION ALL BY NAME
        SELECT 'change' AS phase, true AS sets, seq, committed_at, after_rule.*
        FROM rule_log WHERE op IN ('c', 'r', 'u')
    )
    WHERE source_table IS NOT NULL AND operate_type IS NOT NULL
),
versions AS (
    SELECT *, operate_type AS operation, committed_at AS valid_from,
           lead(committed_at) OVER same_key AS valid_to
    FROM history
    WINDOW same_key AS (PARTITION BY source_table, operate_type ORDER BY place)
    QUALIFY sets AND lead(phase) OVER same_key IS DISTINCT FROM 'snapshot'
),
current_rules AS (SELECT * EXCLUDE (seq) FROM versions WHERE valid_to IS NULL)
