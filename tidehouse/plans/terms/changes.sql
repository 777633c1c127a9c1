-- Database changes. Numbers lose their ".0", so that 1.0 reads as the text 1.
change_documents AS (
    SELECT seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at, payload,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN
               regexp_replace(json(payload), '("(?:[^"\\]|\\.)*")|\.0([,}\]])', '\1\2', 'g')::JSON
           END AS doc
    FROM db_changes
),
change_fields AS (
    SELECT *, doc ->> 'table' AS source_table, doc ->> 'type' AS change_type,
           if(change_type = 'bootstrap-insert', 'insert', change_type) AS operation,
           try_cast(regexp_extract(doc ->> 'ts', '^[0-9]{1,10}$') AS BIGINT) AS ts,
           if(json_type(doc, '$.data') = 'OBJECT', doc -> 'data', NULL) AS data,
           nullif(doc ->> '$.data.id', '') AS record_id
    FROM change_documents
),
changes AS (
    SELECT * FROM change_fields
    WHERE data IS NOT NULL
      AND regexp_matches(source_table, '[^\pZ\t-\r\x{85}]|[\x{A0}\x{2007}\x{202F}]')
),
row_changes AS (
    SELECT * FROM changes
    WHERE operation IN ('insert', 'update', 'delete') AND record_id IS NOT NULL
),
-- One row per field of a changed row; a nested object has its keys in order.
data_fields AS (
    SELECT seq, entry.key AS field,
           list_sort(map_entries(try_cast(entry.value AS MAP(VARCHAR, JSON)))) AS nested,
           if(json_type(entry.value) = 'OBJECT', to_json(map_from_entries(nested)), entry.value)
               AS value,
           value ->> '$' AS content
    FROM (SELECT seq, unnest(map_entries(data::MAP(VARCHAR, JSON))) AS entry FROM changes)
),
records AS (
    SELECT source_table, record_id, seq, ts, data, epoch_ms(ts * 1000)::DATE AS day,
           data ->> 'order_id' AS order_id, data ->> 'sku_id' AS sku_id,
           data ->> 'user_id' AS user_id, data ->> 'area_id' AS area_id,
           '^-?[0-9]{1,9}(\.[0-9]{1,2})?$' AS money,
           try_cast(regexp_extract(data ->> 'quantity', '^[0-9]{1,9}$') AS BIGINT) AS quantity,
           try_cast(regexp_extract(data ->> 'unit_price', money) AS DECIMAL(18, 2)) AS unit_price,
           try_cast(regexp_extract(data ->> 'amount', money) AS DECIMAL(18, 2)) AS amount,
           try_cast(regexp_extract(data ->> 'total', money) AS DECIMAL(18, 2)) AS total,
           (quantity * unit_price)::DECIMAL(38, 2) AS line_amount
    FROM row_changes
    WHERE operation = 'insert'
    QUALIFY seq = min(seq) OVER (PARTITION BY source_table, record_id)
),
order_records AS (SELECT * FROM records WHERE source_table = 'order_info'),
line_records AS (SELECT * FROM records WHERE source_table = 'order_detail')
