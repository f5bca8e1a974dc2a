-- Valid latest deliveries pointing at an unknown courier, order or order second.
WITH {warehouse_ctes},
r AS (
  SELECT delivery_id, unnest([
    CASE WHEN courier_id NOT IN (SELECT courier_id FROM w_couriers) THEN 'courier' END,
    CASE WHEN order_id NOT IN (SELECT order_key FROM w_orders) THEN 'order' END,
    CASE WHEN date_trunc('second', order_ts) NOT IN (SELECT date FROM lo) THEN 'timestamp' END
  ]) AS missing
  FROM w_valid_deliveries
)
SELECT delivery_id, missing FROM r WHERE missing IS NOT NULL
