WITH {{logs}},
gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq) AS gap FROM views),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY mid ORDER BY ts, seq) AS visit
    FROM gaps
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS page_views,
       first(page_id ORDER BY ts, seq) AS entry_page, last(page_id ORDER BY ts, seq) AS exit_page,
       coalesce(sum(stay_ms), 0)::BIGINT AS stay_ms
FROM numbered
GROUP BY mid, visit
