-- Closed orders of the order dimension that no valid delivery names.
WITH {warehouse_ctes}
SELECT order_key, restaurant_key, ts FROM w_orders o
WHERE order_status = 'CLOSED'
  AND NOT EXISTS (SELECT 1 FROM w_valid_deliveries d WHERE d.order_id = o.order_key)
