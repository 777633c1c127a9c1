WITH {{payments}}
SELECT seq, tx_id, user_id, ts, first(seq) OVER same_id AS original_seq,
       ts - first(ts) OVER same_id AS gap_s,
       CASE WHEN seq > min(seq) OVER (PARTITION BY tx_id, user_id, ts) THEN 'resend'
            WHEN user_id <> first(user_id) OVER same_id THEN 'other_user'
            ELSE 'repeat_charge' END AS kind
FROM pays
WINDOW same_id AS (PARTITION BY tx_id ORDER BY seq)
QUALIFY seq <> original_seq
