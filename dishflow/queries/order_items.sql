-- One row per item of each order's latest version, with its 0-based position.
WITH lo AS (
  SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
)
SELECT order_key, CAST(pos - 1 AS INTEGER) AS pos, restaurant_key, final_status,
       it.id AS product_id, it.name AS name, it.price AS price, it.quantity AS quantity,
       CAST(it.price * it.quantity AS DECIMAL(38,5)) AS line_total
FROM (SELECT _id AS order_key, restaurant.id AS restaurant_key, final_status,
             unnest(order_items) AS it, generate_subscripts(order_items, 1) AS pos
      FROM lo)
