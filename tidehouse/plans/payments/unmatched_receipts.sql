WITH RECURSIVE {{payments}}, {{outcomes}}
SELECT tx_id, receipt_seq, channel, receipt_ts FROM outcomes WHERE status = 'unmatched_receipt'
