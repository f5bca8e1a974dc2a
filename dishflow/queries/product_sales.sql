-- Sales facts: items of known, non-cancelled orders (latest version) matched to bonus payments.
WITH lo AS (
  SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
),
lu AS (
  SELECT _id, name, login FROM user_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
),
lr AS (
  SELECT _id, name FROM restaurant_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
),
known AS (
  SELECT lo.* FROM lo
  WHERE lo.restaurant.id IN (SELECT _id FROM lr WHERE name IS NOT NULL)
    AND lo."user".id IN (SELECT _id FROM lu WHERE name IS NOT NULL AND login IS NOT NULL)
),
items AS (
  SELECT order_key, it.id AS product_id, it.price AS price, it.quantity AS quantity
  FROM (SELECT _id AS order_key, unnest(order_items) AS it, generate_subscripts(order_items, 1) AS pos
        FROM known WHERE final_status <> 'CANCELLED')
  WHERE it.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_key, it.id ORDER BY pos DESC) = 1
),
products AS (
  SELECT DISTINCT it.id AS product_id
  FROM (SELECT unnest(order_items) AS it FROM lo
        WHERE lo.restaurant.id IN (SELECT _id FROM lr WHERE name IS NOT NULL))
  WHERE it.id IS NOT NULL
),
ev AS (
  SELECT id, CASE WHEN json_valid(event_value) THEN event_value END AS jt
  FROM bonus_outbox WHERE event_type = 'bonus_transaction'
),
ev2 AS (
  SELECT id, jt, CASE WHEN json_type(jt, '$.product_payments') = 'ARRAY'
                      THEN json_extract(jt, '$.product_payments[*]') END AS arr
  FROM ev WHERE json_type(jt) = 'OBJECT'
),
elems AS (
  SELECT id AS event_id, json_extract_string(jt, '$.order_id') AS order_id,
         unnest(arr) AS e, generate_subscripts(arr, 1) AS pos
  FROM ev2
),
pays AS (
  SELECT event_id, pos, order_id, json_extract_string(e, '$.product_id') AS product_id,
         json_extract_string(e, '$.bonus_payment') AS bp, json_extract_string(e, '$.bonus_grant') AS bg
  FROM elems
),
pays_ok AS (
  SELECT order_id, product_id,
         TRY_CAST(trim(bp) AS DECIMAL(19,5)) AS bonus_payment, TRY_CAST(trim(bg) AS DECIMAL(19,5)) AS bonus_grant
  FROM pays
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    AND regexp_full_match(bp, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
    AND regexp_full_match(bg, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
  QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY event_id DESC, pos DESC) = 1
)
SELECT i.order_key, i.product_id AS product_key, i.quantity AS count,
       CAST(i.price AS DECIMAL(14,2)) AS price,
       CAST(i.price * i.quantity AS DECIMAL(14,2)) AS total_sum,
       CAST(p.bonus_payment AS DECIMAL(14,2)) AS bonus_payment,
       CAST(p.bonus_grant AS DECIMAL(14,2)) AS bonus_grant
FROM items i
JOIN pays_ok p ON p.order_id = i.order_key AND p.product_id = i.product_id
WHERE i.product_id IN (SELECT product_id FROM products)
