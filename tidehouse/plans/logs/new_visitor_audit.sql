WITH {{logs}}
SELECT day, version, count(*) AS claims,
       count(*) FILTER (day <> first_day) AS cleared_claims,
       count(*) FILTER (day < first_day) AS backdated_claims,
       count(DISTINCT mid) AS claiming_devices,
       count(DISTINCT mid) FILTER (day = first_day) AS new_devices,
       cleared_claims / claims AS cleared_share
FROM repaired
WHERE is_new = '1'
GROUP BY day, version
