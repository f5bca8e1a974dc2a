-- What each settled or delivered order brought in, what is owed for it and what remains.
WITH {warehouse_ctes},
sales AS ({product_sales}),
ledger AS ({ledger_rows}),
s AS (SELECT order_key, sum(total_sum) AS t, sum(bonus_payment) AS b FROM sales GROUP BY order_key),
d AS (
  SELECT r.order_key, sum(tip_sum) AS p,
         sum(CASE tier WHEN 0 THEN greatest(sum * 0.05, 100) WHEN 1 THEN greatest(sum * 0.07, 150)
                       WHEN 2 THEN greatest(sum * 0.08, 175) ELSE greatest(sum * 0.10, 200) END) AS c
  FROM w_resolved r JOIN ledger l
    ON l.courier_key = r.courier_key AND l.settlement_year = year(r.ts) AND l.settlement_month = month(r.ts)
  GROUP BY r.order_key
),
parts AS (
  SELECT o.order_key, restaurant_key, order_status, CAST(ts AS DATE) AS day, coalesce(c, 0) AS c, coalesce(p, 0) AS p,
         CASE WHEN order_status = 'CLOSED' THEN coalesce(t, 0) ELSE 0 END AS t,
         CASE WHEN order_status = 'CLOSED' THEN coalesce(b, 0) ELSE 0 END AS b
  FROM w_orders o LEFT JOIN s ON s.order_key = o.order_key LEFT JOIN d ON d.order_key = o.order_key
  WHERE d.order_key IS NOT NULL OR (order_status = 'CLOSED' AND s.order_key IS NOT NULL)
)
SELECT order_key, restaurant_key, order_status, day, CAST(t AS DECIMAL(14,2)), CAST(0.75 * t - b AS DECIMAL(14,2)),
       CAST(c + 0.95 * p AS DECIMAL(14,2)), CAST(0.25 * t - c + 0.05 * p AS DECIMAL(14,2))
FROM parts
