WITH {{logs}}
SELECT mid, min(first_day) AS first_claim_day, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS logs, arg_max(uid, seq) AS last_uid, arg_max(version, seq) AS last_version
FROM repaired
GROUP BY mid
