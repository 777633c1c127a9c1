WITH {{logs}},
cohorts AS (SELECT day AS first_day, count(*) AS cohort_devices FROM first_claims GROUP BY day)
SELECT first_day AS cohort_day, (day - first_day)::INT AS day_offset, cohort_devices,
       count(DISTINCT mid) AS active_devices, active_devices / cohort_devices AS retention
FROM repaired JOIN cohorts USING (first_day)
WHERE day >= first_day
GROUP BY first_day, day, cohort_devices
