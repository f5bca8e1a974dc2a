-- Every delivery response row, valid or quarantined with its first broken rule.
WITH d AS (
  {delivery_fields}
),
r AS (
  SELECT fetched_at, page_offset, body, CASE
    WHEN NOT is_object THEN 'malformed_json'
    WHEN delivery_id IS NULL THEN 'missing:delivery_id'
    WHEN order_id IS NULL THEN 'missing:order_id'
    WHEN courier_id IS NULL THEN 'missing:courier_id'
    WHEN ts_t IS NULL THEN 'missing:order_ts'
    WHEN address IS NULL THEN 'missing:address'
    WHEN rate_t IS NULL THEN 'missing:rate'
    WHEN sum_t IS NULL THEN 'missing:sum'
    WHEN tip_t IS NULL THEN 'missing:tip_sum'
    WHEN order_ts IS NULL THEN 'bad_type:order_ts'
    WHEN rate IS NULL THEN 'bad_type:rate'
    WHEN sum IS NULL THEN 'bad_type:sum'
    WHEN tip_sum IS NULL THEN 'bad_type:tip_sum'
  END AS reason
  FROM d
)
SELECT fetched_at, page_offset, body, CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason
FROM r
