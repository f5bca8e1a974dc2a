-- Courier ledger rows breaking each declared range rule (NULL passes).
WITH {warehouse_ctes},
g AS (
  SELECT courier_key, year(ts) AS y, month(ts) AS m, count(*) AS n, sum(rate) AS s, sum(sum) AS total,
         sum(tip_sum) AS tips,
         sum(greatest(sum * 0.05, 100)) AS c0, sum(greatest(sum * 0.07, 150)) AS c1,
         sum(greatest(sum * 0.08, 175)) AS c2, sum(greatest(sum * 0.10, 200)) AS c3
  FROM w_resolved WHERE courier_key IN (SELECT courier_id FROM w_couriers)
  GROUP BY courier_key, year(ts), month(ts)
),
l AS (
  SELECT y, m, n, CAST(CAST(sign(s) * ((abs(s) * 20 + n) // (2 * n)) AS DECIMAL(20,0)) / 10 AS DECIMAL(14,1)) AS rate_avg,
         CAST(total AS DECIMAL(14,2)) AS total, CAST(total * 0.25 AS DECIMAL(14,2)) AS fee,
         CAST(pay AS DECIMAL(14,2)) AS pay, CAST(tips AS DECIMAL(14,2)) AS tips,
         CAST(pay + tips * 0.95 AS DECIMAL(14,2)) AS reward
  FROM (SELECT *, CASE WHEN s < 4 * n THEN c0 WHEN 2 * s < 9 * n THEN c1 WHEN 10 * s < 49 * n THEN c2 ELSE c3 END AS pay
        FROM g)
)
SELECT 'settlement_year' AS rule, CAST(count(*) FILTER (WHERE NOT (y >= 2022 AND y < 2500)) AS BIGINT) AS violations FROM l
UNION ALL SELECT 'settlement_month', CAST(count(*) FILTER (WHERE NOT (m BETWEEN 1 AND 12)) AS BIGINT) FROM l
UNION ALL SELECT 'rate_avg', CAST(count(*) FILTER (WHERE NOT (rate_avg BETWEEN 1 AND 5)) AS BIGINT) FROM l
UNION ALL SELECT 'orders_count', CAST(count(*) FILTER (WHERE NOT (n > 0)) AS BIGINT) FROM l
UNION ALL SELECT 'orders_total_sum', CAST(count(*) FILTER (WHERE NOT (total > 0)) AS BIGINT) FROM l
UNION ALL SELECT 'order_processing_fee', CAST(count(*) FILTER (WHERE NOT (fee > 0)) AS BIGINT) FROM l
UNION ALL SELECT 'courier_order_sum', CAST(count(*) FILTER (WHERE NOT (pay > 0)) AS BIGINT) FROM l
UNION ALL SELECT 'courier_tips_sum', CAST(count(*) FILTER (WHERE NOT (tips > 0)) AS BIGINT) FROM l
UNION ALL SELECT 'courier_reward_sum', CAST(count(*) FILTER (WHERE NOT (reward > 0)) AS BIGINT) FROM l
