WITH {{logs}}
SELECT day, page_id, flag AS is_new, count(*) AS impressions, count(DISTINCT seq) AS page_views,
       count(DISTINCT mid) AS devices
FROM impressions
GROUP BY ALL
