WITH {{logs}},
launches AS (
    SELECT day, version, mid, json_type(doc, '$.err') = 'OBJECT' AS failed,
           try_cast(regexp_extract(doc ->> '$.start.load_ms', '^[0-9]{1,9}$') AS BIGINT) AS load_ms
    FROM logs
    WHERE is_start AND ts IS NOT NULL
)
SELECT day, version, count(*) AS starts, count(DISTINCT mid) AS devices,
       count(*) FILTER (failed) AS failed_starts, count(load_ms) AS timed_starts,
       list(load_ms ORDER BY load_ms)[(timed_starts + 1) // 2] AS median_load_ms,
       list(load_ms ORDER BY load_ms)[(95 * timed_starts + 99) // 100] AS p95_load_ms
FROM launches
GROUP BY day, version
