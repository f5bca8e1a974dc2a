-- Common table expressions of the warehouse, included by other reference queries.
lo AS (SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1),
lu AS (SELECT * FROM user_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1),
lr AS (SELECT * FROM restaurant_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1),
w_users AS (SELECT _id AS user_id FROM lu WHERE name IS NOT NULL AND login IS NOT NULL),
w_restaurants AS (SELECT _id AS restaurant_id, name AS restaurant_name FROM lr WHERE name IS NOT NULL),
w_orders AS (
  SELECT _id AS order_key, final_status AS order_status, restaurant.id AS restaurant_key, "user".id AS user_key, date AS ts
  FROM lo
  WHERE restaurant.id IN (SELECT restaurant_id FROM w_restaurants) AND "user".id IN (SELECT user_id FROM w_users)
),
cf AS (
  SELECT fetched_at, page_offset, body,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS j
  FROM courier_feed
),
w_valid_couriers AS (
  SELECT fetched_at, page_offset, body, json_extract_string(j, '$._id') AS courier_id,
         json_extract_string(j, '$.name') AS courier_name
  FROM cf
  WHERE j IS NOT NULL AND json_type(j, '$._id') = 'VARCHAR' AND json_extract_string(j, '$._id') <> ''
    AND json_type(j, '$.name') = 'VARCHAR'
),
w_couriers AS (
  SELECT courier_id, courier_name FROM w_valid_couriers
  QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY fetched_at DESC, page_offset DESC, body DESC) = 1
),
w_delivery_rows AS ({delivery_fields}),
w_latest_deliveries AS (
  SELECT * FROM w_delivery_rows
  WHERE is_object AND json_type(j, '$.delivery_id') = 'VARCHAR' AND delivery_id <> ''
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC, page_offset DESC, body DESC) = 1
),
w_valid_deliveries AS (
  SELECT * FROM w_latest_deliveries
  WHERE delivery_id IS NOT NULL AND order_id IS NOT NULL AND courier_id IS NOT NULL AND order_ts IS NOT NULL
    AND address IS NOT NULL AND rate IS NOT NULL AND sum IS NOT NULL AND tip_sum IS NOT NULL
),
w_resolved AS (
  SELECT delivery_id AS delivery_key, address, order_id AS order_key, courier_id AS courier_key,
         date_trunc('second', order_ts) AS ts, rate, sum, tip_sum
  FROM w_valid_deliveries
  WHERE courier_id IN (SELECT courier_id FROM w_couriers) AND order_id IN (SELECT order_key FROM w_orders)
    AND date_trunc('second', order_ts) IN (SELECT date FROM lo)
)
