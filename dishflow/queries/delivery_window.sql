-- Deliveries a weekly run on 2025-03-10 requests: order time in [2025-03-03, 2025-03-10), latest response per delivery.
WITH d AS ({delivery_fields})
SELECT delivery_id, order_ts, courier_id, order_id FROM d
WHERE is_object AND delivery_id IS NOT NULL AND order_ts IS NOT NULL
  AND order_ts >= TIMESTAMP '2025-03-03 00:00:00' AND order_ts < TIMESTAMP '2025-03-10 00:00:00'
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC, page_offset DESC, body DESC) = 1
