WITH RECURSIVE {{payments}}, {{outcomes}}
SELECT tx_id, pay_seq, user_id, pay_ts FROM outcomes WHERE status = 'unmatched_pay'
