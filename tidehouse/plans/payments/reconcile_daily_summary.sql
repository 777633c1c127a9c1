WITH RECURSIVE {{payments}}, {{outcomes}}
SELECT epoch_ms(coalesce(pay_ts, receipt_ts) * 1000)::DATE AS day, channel,
       count(*) FILTER (status = 'matched') AS matched,
       count(*) FILTER (status = 'unmatched_pay') AS unmatched_pays,
       count(*) FILTER (status = 'unmatched_receipt') AS unmatched_receipts,
       count(*) FILTER (status = 'superseded') AS superseded,
       matched / count(*) AS match_rate, avg(receipt_ts - pay_ts) AS mean_gap_s
FROM outcomes
GROUP BY day, channel
