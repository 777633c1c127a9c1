WITH {{changes}},
updates AS (
    SELECT record_id AS order_id, ts, data ->> 'status' AS status, data ->> 'user_id' AS user_id,
           try_cast(regexp_extract(data ->> 'total', '^-?[0-9]{1,9}(\.[0-9]{1,2})?$')
                    AS DECIMAL(18, 2)) AS total,
           row_number() OVER (ORDER BY ts, seq) AS turn
    FROM row_changes
    WHERE source_table = 'order_info' AND operation <> 'delete' AND ts IS NOT NULL
      AND status IS NOT NULL
)
SELECT order_id, arg_max(status, turn) AS status, max(ts) AS updated_ts,
       arg_max(user_id, turn) AS user_id, arg_max(total, turn) AS total,
       min(ts) FILTER (status = 'created') AS created_ts,
       min(ts) FILTER (status = 'paid') AS paid_ts,
       min(ts) FILTER (status = 'shipped') AS shipped_ts,
       min(ts) FILTER (status = 'done') AS done_ts,
       min(ts) FILTER (status = 'cancelled') AS cancelled_ts,
       min(ts) FILTER (status = 'refunded') AS refunded_ts
FROM updates
GROUP BY order_id
