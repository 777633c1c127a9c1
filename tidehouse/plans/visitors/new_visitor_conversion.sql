WITH {{logs}}, {{changes}},
users AS (SELECT mid, arg_min(uid, seq) AS user_id FROM logs GROUP BY mid),
devices AS (
    SELECT claim.day AS cohort_day, channel, user_id, EXISTS (
        SELECT 1 FROM order_records AS placed
        WHERE placed.user_id = users.user_id
          AND placed.ts * 1000 >= claim.ts AND placed.ts * 1000 < claim.ts + 7 * 86400000
    ) AS converted
    FROM first_claims AS claim JOIN users USING (mid)
)
SELECT cohort_day, channel, count(*) AS new_devices, count(user_id) AS known_devices,
       count(*) FILTER (converted) AS converted_devices,
       converted_devices / new_devices AS conversion
FROM devices
GROUP BY cohort_day, channel
