-- High-water mark of every staging workflow after a complete load.
WITH last_doc AS (
  SELECT 'stg_restaurants' AS workflow_key, update_ts, _id FROM restaurant_docs
  UNION ALL SELECT 'stg_users', update_ts, _id FROM user_docs
  UNION ALL SELECT 'stg_orders', update_ts, _id FROM order_docs
),
top AS (
  SELECT workflow_key, update_ts, _id FROM last_doc
  QUALIFY row_number() OVER (PARTITION BY workflow_key ORDER BY update_ts DESC, _id DESC) = 1
)
SELECT 'stg_bonus_ranks' AS workflow_key, CAST(max(id) AS VARCHAR) AS cursor_value FROM rank_tiers
UNION ALL SELECT 'stg_bonus_users', CAST(max(id) AS VARCHAR) FROM loyalty_users
UNION ALL SELECT 'stg_bonus_events', CAST(max(id) AS VARCHAR) FROM bonus_outbox
UNION ALL SELECT workflow_key, strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f') || '|' || _id FROM top
