WITH {{payments}}
SELECT * EXCLUDE (gap_s, missed_live) FROM same_transaction WHERE gap_s BETWEEN -3 AND 5
