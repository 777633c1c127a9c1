WITH {{payments}},
silences AS (
    SELECT channel, lag(ts) OVER (PARTITION BY channel ORDER BY ts) AS start_ts, ts AS end_ts
    FROM (SELECT DISTINCT channel, ts FROM receipts WHERE channel IS NOT NULL)
),
ranked AS (
    SELECT channel,
           row_number() OVER (PARTITION BY channel ORDER BY start_ts - end_ts, start_ts)::INT
               AS place,
           start_ts, end_ts, end_ts - start_ts AS silent_s
    FROM silences
    WHERE start_ts IS NOT NULL
)
SELECT ranked.*, count(*) AS backlog
FROM ranked JOIN receipts USING (channel)
WHERE place <= 10 AND ts BETWEEN end_ts AND end_ts + 120
GROUP BY ALL
