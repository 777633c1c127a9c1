WITH RECURSIVE {{payments}}, {{outcomes}},
nearest AS (
    SELECT own.side, own.seq, own.tx_id, own.ts, other.seq AS other_seq,
           if(own.side = 'pay', other.ts - own.ts, own.ts - other.ts) AS gap_s
    FROM outcomes
    JOIN payment_events AS own
      ON status = 'unmatched_' || own.side AND own.seq = coalesce(pay_seq, receipt_seq)
    LEFT JOIN payment_events AS other ON other.tx_id = own.tx_id AND other.side <> own.side
    QUALIFY row_number() OVER (
        PARTITION BY own.side, own.seq ORDER BY abs(other.ts - own.ts), other.ts, other.seq
    ) = 1
)
SELECT *, CASE WHEN gap_s IS NULL THEN 'no_counterpart' WHEN gap_s < -3 THEN 'receipt_early'
               WHEN gap_s > 5 THEN 'receipt_late' ELSE 'contended' END AS cause
FROM nearest
