-- Settlement refreshed from rows before 2025-04-01, then from all rows, merged: new measures, first names, vanished keys kept.
WITH r1 AS (
  WITH order_docs AS (SELECT * FROM order_docs WHERE update_ts < TIMESTAMP '2025-04-01 00:00:00'),
       user_docs AS (SELECT * FROM user_docs WHERE update_ts < TIMESTAMP '2025-04-01 00:00:00'),
       restaurant_docs AS (SELECT * FROM restaurant_docs WHERE update_ts < TIMESTAMP '2025-04-01 00:00:00'),
       bonus_outbox AS (SELECT * FROM bonus_outbox WHERE event_ts < TIMESTAMP '2025-04-01 00:00:00')
  SELECT * FROM ({settlement_rows})
),
r2 AS (SELECT * FROM ({settlement_rows}))
SELECT r2.restaurant_key, coalesce(r1.restaurant_name, r2.restaurant_name) AS restaurant_name, r2.settlement_date,
       r2.orders_count, r2.orders_total_sum, r2.orders_bonus_payment_sum, r2.orders_bonus_granted_sum,
       r2.order_processing_fee, r2.restaurant_reward_sum
FROM r2 LEFT JOIN r1 ON r1.restaurant_key = r2.restaurant_key AND r1.settlement_date = r2.settlement_date
UNION ALL
SELECT r1.* FROM r1
WHERE NOT EXISTS (SELECT 1 FROM r2 WHERE r2.restaurant_key = r1.restaurant_key AND r2.settlement_date = r1.settlement_date)
