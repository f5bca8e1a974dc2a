-- Courier-months of the ledger from responses fetched before 2025-04-07 whose pay changes with every response.
WITH a AS (
  WITH courier_feed AS (SELECT * FROM courier_feed WHERE fetched_at < TIMESTAMP '2025-04-07 00:00:00'),
       delivery_feed AS (SELECT * FROM delivery_feed WHERE fetched_at < TIMESTAMP '2025-04-07 00:00:00')
  SELECT * FROM ({ledger_rows})
),
b AS (SELECT * FROM ({ledger_rows}))
SELECT a.courier_key, a.settlement_year, a.settlement_month, a.orders_count AS orders_count_a,
       b.orders_count AS orders_count_b, a.rate_avg AS rate_avg_a, b.rate_avg AS rate_avg_b,
       a.courier_reward_sum AS reward_a, b.courier_reward_sum AS reward_b,
       a.tier IS DISTINCT FROM b.tier AS tier_changed
FROM a LEFT JOIN b ON b.courier_key = a.courier_key AND b.settlement_year = a.settlement_year
                  AND b.settlement_month = a.settlement_month
WHERE b.orders_count IS NULL OR a.courier_order_sum IS DISTINCT FROM b.courier_order_sum
   OR a.courier_tips_sum IS DISTINCT FROM b.courier_tips_sum OR a.rate_avg IS DISTINCT FROM b.rate_avg
   OR a.orders_count IS DISTINCT FROM b.orders_count
