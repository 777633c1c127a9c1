WITH {{logs}}
SELECT mid, day, seq, ts, page_id, channel, flag AS is_new
FROM views
QUALIFY seq = min(seq) OVER (PARTITION BY mid, day)
