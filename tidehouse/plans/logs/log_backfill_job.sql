WITH {{logs}},
local AS (
    SELECT seq, mid, is_new, is_start, doc, displays,
           timezone('Asia/Shanghai', timezone('UTC', epoch_ms(ts)))::DATE AS day
    FROM logs
),
flagged AS (
    SELECT *, is_new = '1' AND day = arg_min(day, seq) FILTER (is_new = '1') OVER device AS new
    FROM local
    WINDOW device AS (PARTITION BY mid)
),
details AS (
    SELECT if(is_start, 'dwd_start_log', 'dwd_page_log') AS detail_table, seq, mid, day, new
    FROM flagged
    UNION ALL
    SELECT 'dwd_display_log', seq, mid, day, new
    FROM (SELECT *, unnest(displays) AS shown FROM flagged)
    WHERE NOT is_start AND json_type(doc, '$.page') = 'OBJECT' AND json_type(shown) = 'OBJECT'
)
SELECT detail_table, day, count(*) AS row_count, count(DISTINCT mid) AS devices,
       count(*) FILTER (new) AS new_rows, min(seq) AS first_seq, max(seq) AS last_seq
FROM details
GROUP BY ALL
