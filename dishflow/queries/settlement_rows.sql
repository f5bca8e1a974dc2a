-- Daily settlement per restaurant over the whole warehouse (restaurant surrogate left out).
WITH {warehouse_ctes},
sales AS ({product_sales}),
per_order AS (
  SELECT order_key, sum(total_sum) AS t, sum(bonus_payment) AS b, sum(bonus_grant) AS g FROM sales GROUP BY order_key
)
SELECT o.restaurant_key, r.restaurant_name, CAST(o.ts AS DATE) AS settlement_date,
       CAST(count(*) AS BIGINT) AS orders_count, CAST(sum(p.t) AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(sum(p.b) AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(sum(p.g) AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
       CAST(sum(p.t) * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(sum(p.t) * 0.75 - sum(p.b) AS DECIMAL(14,2)) AS restaurant_reward_sum
FROM w_orders o JOIN per_order p ON p.order_key = o.order_key
JOIN w_restaurants r ON r.restaurant_id = o.restaurant_key
WHERE o.order_status = 'CLOSED'
GROUP BY o.restaurant_key, r.restaurant_name, CAST(o.ts AS DATE)
