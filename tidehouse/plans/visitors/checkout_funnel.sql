WITH RECURSIVE {{logs}},
stages AS (
    SELECT mid, day, ts, list_position(['detail', 'cart', 'checkout', 'confirm'], page_id) AS step
    FROM views
),
reached AS (
    SELECT * FROM stages WHERE step = 1
    UNION
    SELECT next.* FROM reached JOIN stages AS next USING (mid, day)
    WHERE next.step = reached.step + 1 AND next.ts > reached.ts
)
SELECT day, count(DISTINCT mid) FILTER (step = 1) AS detail_devices,
       count(DISTINCT mid) FILTER (step = 2) AS cart_devices,
       count(DISTINCT mid) FILTER (step = 3) AS checkout_devices,
       count(DISTINCT mid) FILTER (step = 4) AS confirm_devices,
       confirm_devices / detail_devices AS conversion
FROM reached
GROUP BY day
