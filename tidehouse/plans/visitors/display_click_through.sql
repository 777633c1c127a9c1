WITH {{logs}}
SELECT page_id, kind, pos, count(*) AS impressions, count(*) FILTER (clicked) AS clicked,
       count(*) FILTER (clicked) / count(*) AS click_rate
FROM labelled_impressions
GROUP BY ALL
