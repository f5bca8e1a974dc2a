-- Rows, order totals and rewards of both marts after a full refresh.
WITH {warehouse_ctes},
sales AS ({product_sales}),
per_order AS (SELECT order_key, sum(total_sum) AS t, sum(bonus_payment) AS b FROM sales GROUP BY order_key),
settle AS (
  SELECT o.restaurant_key, CAST(o.ts AS DATE) AS d, CAST(sum(p.t) AS DECIMAL(14,2)) AS total,
         CAST(sum(p.t) * 0.75 - sum(p.b) AS DECIMAL(14,2)) AS reward
  FROM w_orders o JOIN per_order p ON p.order_key = o.order_key
  WHERE o.order_status = 'CLOSED'
  GROUP BY o.restaurant_key, CAST(o.ts AS DATE)
),
g AS (
  SELECT courier_key, year(ts) AS y, month(ts) AS m, count(*) AS n, sum(rate) AS s, sum(sum) AS total,
         sum(tip_sum) AS tips,
         sum(greatest(sum * 0.05, 100)) AS c0, sum(greatest(sum * 0.07, 150)) AS c1,
         sum(greatest(sum * 0.08, 175)) AS c2, sum(greatest(sum * 0.10, 200)) AS c3
  FROM w_resolved GROUP BY courier_key, year(ts), month(ts)
),
ledger AS (
  SELECT CAST(total AS DECIMAL(14,2)) AS total,
         CAST(CASE WHEN s < 4 * n THEN c0 WHEN 2 * s < 9 * n THEN c1 WHEN 10 * s < 49 * n THEN c2 ELSE c3 END
              + tips * 0.95 AS DECIMAL(14,2)) AS reward
  FROM g
)
SELECT 'dm_settlement_report' AS mart, CAST(count(*) AS BIGINT) AS rows, CAST(sum(total) AS DECIMAL(20,2)) AS total,
       CAST(sum(reward) AS DECIMAL(20,2)) AS reward FROM settle
UNION ALL
SELECT 'dm_courier_ledger', CAST(count(*) AS BIGINT), CAST(sum(total) AS DECIMAL(20,2)), CAST(sum(reward) AS DECIMAL(20,2))
FROM ledger
