-- Items of closed orders per restaurant, month and outcome.
WITH {warehouse_ctes},
sales AS ({product_sales}),
x AS (
  SELECT _id AS order_key, restaurant.id AS restaurant_key, date, unnest(order_items) AS it, generate_subscripts(order_items, 1) AS pos
  FROM lo WHERE final_status = 'CLOSED'
),
o AS (
  SELECT *, CASE WHEN order_key NOT IN (SELECT order_key FROM w_orders) THEN 'held_back'
                 WHEN EXISTS (SELECT 1 FROM x y WHERE y.order_key = x.order_key AND y.it.id = x.it.id AND y.pos > x.pos) THEN 'repeated'
                 WHEN NOT EXISTS (SELECT 1 FROM sales s WHERE s.order_key = x.order_key AND s.product_key = x.it.id) THEN 'no_payment'
                 ELSE 'settled' END AS outcome
  FROM x
)
SELECT restaurant_key, CAST(year(date) AS INTEGER), CAST(month(date) AS INTEGER), outcome, count(*), count(DISTINCT order_key),
       CAST(sum(coalesce(it.price * it.quantity, 0)) AS DECIMAL(20,2))
FROM o GROUP BY ALL
