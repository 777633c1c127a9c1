WITH {{logs}}
SELECT seq, mid, ts, page_id, channel
FROM views AS landing
WHERE last_page_id IS NULL AND NOT EXISTS (
    SELECT 1 FROM views AS next
    WHERE next.mid = landing.mid AND next.last_page_id IS NOT NULL
      AND next.ts - landing.ts BETWEEN 0 AND 10000
)
