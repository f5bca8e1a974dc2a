-- Broken rules of bonus transaction events.
WITH ev AS (
  SELECT id, CASE WHEN json_valid(event_value) AND json_type(CASE WHEN json_valid(event_value) THEN event_value END) = 'OBJECT'
                  THEN event_value END AS j
  FROM bonus_outbox WHERE event_type = 'bonus_transaction'
),
e AS (
  SELECT id, j, CASE WHEN json_type(j, '$.product_payments') = 'ARRAY'
                     THEN json_extract(j, '$.product_payments[*]') END AS arr
  FROM ev
),
r AS (
  SELECT id, unnest([
    CASE WHEN j IS NULL THEN 'malformed_json' END,
    CASE WHEN j IS NOT NULL AND json_extract_string(j, '$.order_id') IS NULL THEN 'missing:order_id' END,
    CASE WHEN j IS NOT NULL AND arr IS NULL THEN 'missing:product_payments' END,
    CASE WHEN list_bool_or(list_transform(arr, lambda x: json_extract_string(x, '$.product_id') IS NULL))
         THEN 'missing:product_id' END,
    CASE WHEN list_bool_or(list_transform(arr, lambda x: NOT coalesce(regexp_full_match(
           json_extract_string(x, '$.bonus_payment'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*'), false)))
         THEN 'bad_type:bonus_payment' END,
    CASE WHEN list_bool_or(list_transform(arr, lambda x: NOT coalesce(regexp_full_match(
           json_extract_string(x, '$.bonus_grant'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*'), false)))
         THEN 'bad_type:bonus_grant' END
  ]) AS rule
  FROM e
)
SELECT id, rule FROM r WHERE rule IS NOT NULL
