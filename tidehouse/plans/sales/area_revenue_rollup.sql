WITH {{changes}}
SELECT day, ['city', 'province', 'all'][1 + grouping(province) + grouping(city)] AS grain,
       province, city, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       coalesce(sum(total), 0) AS revenue
FROM order_records LEFT JOIN dim_area ON id = area_id
WHERE ts IS NOT NULL
GROUP BY day, ROLLUP (province, city)
