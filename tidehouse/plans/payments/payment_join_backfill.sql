WITH {{payments}}
SELECT pay_seq, receipt_seq, tx_id, user_id, channel, gap_s, missed_live
FROM same_transaction
WHERE gap_s BETWEEN -3 AND 5
