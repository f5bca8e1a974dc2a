-- Courier ledger measures per courier and month over the whole warehouse, with the tier applied (0 = lowest).
WITH {warehouse_ctes},
g AS (
  SELECT courier_key, year(ts) AS y, month(ts) AS m, count(*) AS n, sum(rate) AS s, sum(sum) AS total,
         sum(tip_sum) AS tips,
         sum(greatest(sum * 0.05, 100)) AS c0, sum(greatest(sum * 0.07, 150)) AS c1,
         sum(greatest(sum * 0.08, 175)) AS c2, sum(greatest(sum * 0.10, 200)) AS c3
  FROM w_resolved GROUP BY courier_key, year(ts), month(ts)
),
t AS (
  SELECT *, CASE WHEN s < 4 * n THEN 0 WHEN 2 * s < 9 * n THEN 1 WHEN 10 * s < 49 * n THEN 2 ELSE 3 END AS tier FROM g
)
SELECT courier_key, CAST(y AS INTEGER) AS settlement_year, CAST(m AS INTEGER) AS settlement_month,
       CAST(n AS BIGINT) AS orders_count,
       CAST(CAST(sign(s) * ((abs(s) * 20 + n) // (2 * n)) AS DECIMAL(20,0)) / 10 AS DECIMAL(14,1)) AS rate_avg,
       CAST(CASE tier WHEN 0 THEN c0 WHEN 1 THEN c1 WHEN 2 THEN c2 ELSE c3 END AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(tips AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST(CASE tier WHEN 0 THEN c0 WHEN 1 THEN c1 WHEN 2 THEN c2 ELSE c3 END + tips * 0.95 AS DECIMAL(14,2))
         AS courier_reward_sum,
       tier
FROM t
