WITH {{logs}},
tallies AS (
    SELECT epoch_ms((ts // 900000 - back) * 900000) AS window_start, item AS sku_id,
           count(DISTINCT mid) AS devices, count(*) AS views
    FROM (SELECT *, unnest(range(4)) AS back FROM detail_views)
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY devices DESC, sku_id)::INT AS place,
       sku_id, devices, views
FROM tallies
QUALIFY place <= 5
