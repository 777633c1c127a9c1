WITH {{payments}}
SELECT feed, seq, tx_id, ts, watermark_ts, watermark_ts - ts AS behind_s FROM valid_lines WHERE late
