-- Closed orders of the order dimension with no sales fact, with item count and whether a bonus event names them.
WITH {warehouse_ctes},
sales AS ({product_sales}),
named AS (
  SELECT DISTINCT json_extract_string(j, '$.order_id') AS order_id
  FROM (SELECT CASE WHEN json_valid(event_value) AND json_type(CASE WHEN json_valid(event_value) THEN event_value END) = 'OBJECT'
                    THEN event_value END AS j
        FROM bonus_outbox WHERE event_type = 'bonus_transaction')
  WHERE j IS NOT NULL AND json_extract_string(j, '$.order_id') IS NOT NULL
)
SELECT o.order_key, o.restaurant_key, CAST(o.ts AS DATE) AS settlement_date,
       CAST(coalesce(len(l.order_items), 0) AS INTEGER) AS items,
       o.order_key IN (SELECT order_id FROM named) AS has_bonus_event
FROM w_orders o JOIN lo l ON l._id = o.order_key
WHERE o.order_status = 'CLOSED' AND o.order_key NOT IN (SELECT order_key FROM sales)
