WITH {{payments}}
SELECT seq, user_id, tx_id, ts FROM pays
