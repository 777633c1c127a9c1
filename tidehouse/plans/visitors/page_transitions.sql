WITH {{logs}},
steps AS (
    SELECT mid, page_id AS from_page, lead(ts) OVER ordered - ts AS gap,
           if(gap <= 1800000, lead(page_id) OVER ordered, NULL) AS to_page
    FROM (SELECT * FROM views QUALIFY seq = min(seq) OVER (PARTITION BY payload))
    WINDOW ordered AS (PARTITION BY mid ORDER BY ts, seq)
)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT mid) AS devices,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
       avg(gap) FILTER (to_page IS NOT NULL) AS mean_gap_ms
FROM steps
GROUP BY from_page, to_page
