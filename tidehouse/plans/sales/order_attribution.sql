WITH {{logs}}, {{changes}}
SELECT line.record_id AS detail_id, line.sku_id, placed.user_id, line.line_amount AS amount,
       shown.seq AS log_seq, pos, page_id, kind, placed.ts * 1000 - shown.ts AS lead_ms
FROM line_records AS line
JOIN order_records AS placed ON placed.record_id = line.order_id AND placed.ts IS NOT NULL
LEFT JOIN impressions AS shown
  ON uid = placed.user_id AND item = line.sku_id
 AND placed.ts * 1000 - shown.ts BETWEEN 0 AND 86400000
QUALIFY row_number() OVER (PARTITION BY line.record_id ORDER BY shown.ts DESC, shown.seq, pos) = 1
