-- Broken rules of every delivery response row.
WITH d AS (
  {delivery_fields}
),
r AS (
  SELECT fetched_at, body, delivery_id, unnest([
    CASE WHEN NOT is_object THEN 'malformed_json' END,
    CASE WHEN is_object AND delivery_id IS NULL THEN 'missing:delivery_id' END,
    CASE WHEN is_object AND order_id IS NULL THEN 'missing:order_id' END,
    CASE WHEN is_object AND courier_id IS NULL THEN 'missing:courier_id' END,
    CASE WHEN is_object AND ts_t IS NULL THEN 'missing:order_ts' END,
    CASE WHEN is_object AND address IS NULL THEN 'missing:address' END,
    CASE WHEN is_object AND rate_t IS NULL THEN 'missing:rate' END,
    CASE WHEN is_object AND sum_t IS NULL THEN 'missing:sum' END,
    CASE WHEN is_object AND tip_t IS NULL THEN 'missing:tip_sum' END,
    CASE WHEN is_object AND ts_t IS NOT NULL AND order_ts IS NULL THEN 'bad_type:order_ts' END,
    CASE WHEN is_object AND rate_t IS NOT NULL AND rate IS NULL THEN 'bad_type:rate' END,
    CASE WHEN is_object AND sum_t IS NOT NULL AND sum IS NULL THEN 'bad_type:sum' END,
    CASE WHEN is_object AND tip_t IS NOT NULL AND tip_sum IS NULL THEN 'bad_type:tip_sum' END
  ]) AS rule
  FROM d
)
SELECT fetched_at, body, delivery_id, rule FROM r WHERE rule IS NOT NULL
