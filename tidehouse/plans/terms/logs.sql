-- Behaviour logs. Numbers lose their ".0", so that 1.0 reads as the text 1.
log_documents AS (
    SELECT seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at, payload,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN
               regexp_replace(json(payload), '("(?:[^"\\]|\\.)*")|\.0([,}\]])', '\1\2', 'g')::JSON
           END AS doc
    FROM app_logs
),
log_fields AS (
    SELECT *, doc ->> '$.common.mid' AS mid, doc ->> '$.common.is_new' AS is_new,
           doc ->> '$.common.uid' AS uid, doc ->> '$.common.channel' AS channel,
           doc ->> '$.common.version' AS version, doc ->> '$.page.page_id' AS page_id,
           doc ->> '$.page.last_page_id' AS last_page_id, doc ->> '$.page.item' AS item,
           try_cast(regexp_extract(doc ->> '$.ts', '^[0-9]{1,13}$') AS BIGINT) AS ts,
           try_cast(regexp_extract(doc ->> '$.page.stay_ms', '^[0-9]{1,9}$') AS BIGINT) AS stay_ms,
           coalesce(json_type(doc, '$.start') = 'OBJECT', false) AS is_start,
           coalesce(json_extract(doc, '$.displays[*]'), []) AS displays
    FROM log_documents
),
logs AS (
    SELECT *, epoch_ms(ts)::DATE AS day
    FROM log_fields
    WHERE mid IS NOT NULL AND (is_new IS DISTINCT FROM '1' OR ts IS NOT NULL)
),
first_claims AS (
    SELECT * FROM logs WHERE is_new = '1' QUALIFY seq = min(seq) OVER (PARTITION BY mid)
),
repaired AS (
    SELECT logs.*, claim.day AS first_day,
           if(logs.is_new = '1' AND logs.day <> claim.day, '0', logs.is_new) AS flag
    FROM logs LEFT JOIN first_claims AS claim USING (mid)
),
views AS (SELECT * FROM repaired WHERE NOT is_start AND ts IS NOT NULL AND page_id IS NOT NULL),
detail_views AS (SELECT * FROM views WHERE page_id = 'detail' AND item IS NOT NULL),
impressions AS (
    SELECT * EXCLUDE (shown), shown ->> 'item' AS item, shown ->> 'kind' AS kind
    FROM (
        SELECT seq, mid, uid, ts, day, page_id, flag,
               unnest(displays) AS shown, generate_subscripts(displays, 1)::INT AS pos
        FROM views
    )
    WHERE json_type(shown) = 'OBJECT'
),
labelled_impressions AS (
    SELECT *, EXISTS (
        SELECT 1 FROM detail_views AS opened
        WHERE opened.mid = shown.mid AND opened.item = shown.item
          AND opened.ts - shown.ts BETWEEN 1 AND 300000
    ) AS clicked
    FROM impressions AS shown
)
