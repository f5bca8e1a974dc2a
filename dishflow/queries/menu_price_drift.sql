-- Ordered items differing from the restaurant menu version in force at placement (DuckDB as-of join).
WITH lo AS (
  SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
),
versions AS (
  SELECT _id AS restaurant_key, update_ts AS valid_from, menu FROM restaurant_docs
  QUALIFY row_number() OVER (PARTITION BY _id, update_ts ORDER BY update_ts) = 1
),
items AS (
  SELECT order_key, CAST(pos - 1 AS INTEGER) AS pos, restaurant_key, date, it.id AS product_id,
         it.name AS ordered_name, it.price AS ordered_price
  FROM (SELECT _id AS order_key, restaurant.id AS restaurant_key, date, unnest(order_items) AS it,
               generate_subscripts(order_items, 1) AS pos FROM lo)
  WHERE it.id IS NOT NULL
),
placed AS (
  SELECT i.*, v.valid_from FROM items i ASOF JOIN versions v
  ON i.restaurant_key = v.restaurant_key AND i.date >= v.valid_from
),
dishes AS (
  SELECT restaurant_key, valid_from, d._id AS product_id, d.name AS menu_name, d.price AS menu_price
  FROM (SELECT restaurant_key, valid_from, unnest(menu) AS d FROM versions)
),
m AS (
  SELECT p.*, d.menu_name, d.menu_price,
         d.menu_name IS NOT NULL OR d.menu_price IS NOT NULL AS on_menu,
         lower(trim(regexp_replace(p.ordered_name, '\s+', ' ', 'g')))
           IS NOT DISTINCT FROM lower(trim(regexp_replace(d.menu_name, '\s+', ' ', 'g'))) AS folded_equal
  FROM placed p LEFT JOIN dishes d
    ON d.restaurant_key = p.restaurant_key AND d.valid_from = p.valid_from AND d.product_id = p.product_id
),
f AS (
  SELECT order_key, pos, restaurant_key, product_id, ordered_name, menu_name, ordered_price, menu_price,
         valid_from AS menu_version_ts, NOT on_menu AS not_on_menu,
         on_menu AND ordered_name IS DISTINCT FROM menu_name AND folded_equal AS name_case_or_space,
         on_menu AND ordered_name IS DISTINCT FROM menu_name AND NOT folded_equal AS name_differs,
         on_menu AND ordered_price IS DISTINCT FROM menu_price AS price_differs
  FROM m
)
SELECT * FROM f WHERE not_on_menu OR name_case_or_space OR name_differs OR price_differs
