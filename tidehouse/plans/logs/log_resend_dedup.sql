WITH {{logs}}
SELECT seq, mid, ts FROM logs QUALIFY seq = min(seq) OVER (PARTITION BY payload)
