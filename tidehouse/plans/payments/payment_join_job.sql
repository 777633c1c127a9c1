WITH {{payments}}
SELECT pay_seq, receipt_seq, tx_id, user_id, pay_ts, channel, receipt_ts
FROM same_transaction
WHERE gap_s BETWEEN -3 AND 5 AND NOT missed_live
