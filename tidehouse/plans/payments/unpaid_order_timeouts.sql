WITH {{payments}}
SELECT user_id, ts AS created_ts, min(seq) AS seq, ts + 900 AS deadline_ts
FROM valid_lines AS created
WHERE action = 'create' AND NOT EXISTS (
    SELECT 1 FROM pays
    WHERE pays.user_id = created.user_id AND pays.ts - created.ts BETWEEN 0 AND 900
)
GROUP BY user_id, ts
