-- Every delivery response row cast to the declared delivery schema, with validity.
WITH d AS (
  {delivery_fields}
)
SELECT fetched_at, body, delivery_id, order_id, courier_id, address, order_ts, rate, sum, tip_sum,
       delivery_id IS NOT NULL AND order_id IS NOT NULL AND courier_id IS NOT NULL AND order_ts IS NOT NULL
       AND address IS NOT NULL AND rate IS NOT NULL AND sum IS NOT NULL AND tip_sum IS NOT NULL AS is_valid
FROM d
