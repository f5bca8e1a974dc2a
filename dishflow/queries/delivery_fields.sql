-- Every delivery response row cast to the declared delivery fields.
WITH f AS (
  SELECT fetched_at, page_offset, body,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
              THEN body END AS j
  FROM delivery_feed
),
t AS (
  SELECT fetched_at, page_offset, body, j, j IS NOT NULL AS is_object,
         json_extract_string(j, '$.delivery_id') AS delivery_id, json_extract_string(j, '$.order_id') AS order_id,
         json_extract_string(j, '$.courier_id') AS courier_id, json_extract_string(j, '$.address') AS address,
         json_extract_string(j, '$.order_ts') AS ts_t, json_extract_string(j, '$.rate') AS rate_t,
         json_extract_string(j, '$.sum') AS sum_t, json_extract_string(j, '$.tip_sum') AS tip_t
  FROM f
)
SELECT fetched_at, page_offset, body, j, is_object, delivery_id, order_id, courier_id, address, ts_t, rate_t, sum_t, tip_t,
       CASE WHEN regexp_full_match(ts_t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN TRY_CAST(ts_t AS TIMESTAMP) END AS order_ts,
       CASE WHEN regexp_full_match(rate_t, '[+-]?\d+') THEN TRY_CAST(rate_t AS INTEGER) END AS rate,
       CASE WHEN regexp_full_match(sum_t, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(trim(sum_t) AS DECIMAL(14,2)) END AS sum,
       CASE WHEN regexp_full_match(tip_t, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
            THEN TRY_CAST(trim(tip_t) AS DECIMAL(14,2)) END AS tip_sum
FROM t
