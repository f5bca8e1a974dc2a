-- Rows of the order-side warehouse tables after a complete load.
WITH {warehouse_ctes},
products AS (
  SELECT DISTINCT it.id AS product_id
  FROM (SELECT unnest(order_items) AS it FROM lo WHERE restaurant.id IN (SELECT restaurant_id FROM w_restaurants))
  WHERE it.id IS NOT NULL
)
SELECT 'dm_users' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM w_users
UNION ALL SELECT 'dm_restaurants', CAST(count(*) AS BIGINT) FROM w_restaurants
UNION ALL SELECT 'dm_timestamps', CAST(count(*) AS BIGINT) FROM lo
UNION ALL SELECT 'dm_products', CAST(count(*) AS BIGINT) FROM products
UNION ALL SELECT 'dm_orders', CAST(count(*) AS BIGINT) FROM w_orders
UNION ALL SELECT 'fct_product_sales', CAST(count(*) AS BIGINT) FROM ({product_sales})
