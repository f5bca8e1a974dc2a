-- Delivery facts whose order's latest status is cancelled.
WITH {warehouse_ctes}
SELECT r.delivery_key, r.order_key, r.courier_key, r.ts, r.sum, r.tip_sum
FROM w_resolved r JOIN w_orders o ON o.order_key = r.order_key
WHERE o.order_status = 'CANCELLED'
