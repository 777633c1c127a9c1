WITH {{logs}}
SELECT epoch_ms(ts - ts % 600000) AS window_start, channel, flag AS is_new, count(*) AS page_views,
       count(*) FILTER (last_page_id IS NULL) AS landings, count(DISTINCT mid) AS devices,
       coalesce(sum(stay_ms), 0)::BIGINT AS stay_ms
FROM views
GROUP BY ALL
