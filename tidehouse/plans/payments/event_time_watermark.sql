WITH {{payments}}
SELECT feed, seq, ts, watermark_ts, late FROM valid_lines
