-- Products seen with two or more (name, price, restaurant) variants, and the price the product dimension chose.
WITH {warehouse_ctes},
items AS (
  SELECT it.id AS product_id, it.name AS name, it.price AS price, restaurant_key, update_ts
  FROM (SELECT restaurant.id AS restaurant_key, update_ts, unnest(order_items) AS it FROM lo
        WHERE restaurant.id IN (SELECT restaurant_id FROM w_restaurants))
  WHERE it.id IS NOT NULL
),
variants AS (
  SELECT product_id, name, price, restaurant_key, min(update_ts) AS active_from
  FROM items GROUP BY product_id, name, price, restaurant_key
),
chosen AS (
  SELECT product_id, CAST(price AS DECIMAL(14,2)) AS chosen_price FROM variants
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY active_from DESC, price DESC NULLS LAST,
                             name DESC NULLS LAST, restaurant_key DESC NULLS LAST) = 1
)
SELECT v.product_id, CAST(count(*) AS BIGINT) AS variants, CAST(count(DISTINCT v.name) AS BIGINT) AS names,
       min(v.price) AS min_price, max(v.price) AS max_price, c.chosen_price
FROM variants v JOIN chosen c ON c.product_id = v.product_id
GROUP BY v.product_id, c.chosen_price HAVING count(*) >= 2
