-- Rows and full-precision (time, key) cursor of each document staging table after a complete load.
WITH docs AS (
  SELECT 'ordersystem_restaurants' AS table_name, update_ts, _id FROM restaurant_docs
  UNION ALL SELECT 'ordersystem_users', update_ts, _id FROM user_docs
  UNION ALL SELECT 'ordersystem_orders', update_ts, _id FROM order_docs
),
after AS (SELECT * FROM docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'),
top AS (
  SELECT table_name, update_ts AS cursor_ts, _id AS cursor_key FROM after
  QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY update_ts DESC, _id DESC) = 1
)
SELECT a.table_name, CAST(count(DISTINCT a._id) AS BIGINT) AS rows, t.cursor_ts, t.cursor_key
FROM after a JOIN top t ON t.table_name = a.table_name
GROUP BY a.table_name, t.cursor_ts, t.cursor_key
