-- Unbroken working periods of each courier, with their deliveries and the most open at once.
WITH {warehouse_ctes},
spans AS (
  SELECT courier_id AS courier_key, order_ts AS opened,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.delivery_ts'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(json_extract_string(j, '$.delivery_ts') AS TIMESTAMP) END AS closed
  FROM w_latest_deliveries
  WHERE json_type(j, '$.courier_id') = 'VARCHAR' AND courier_id <> ''
),
usable AS (SELECT *, row_number() OVER () AS n FROM spans WHERE closed > opened),
marked AS (
  SELECT *, coalesce(opened > max(closed) OVER (PARTITION BY courier_key ORDER BY opened, n
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS starts
  FROM usable
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY courier_key ORDER BY opened, n) AS period FROM marked),
crowd AS (
  SELECT a.n, count(*) AS open_then
  FROM usable a JOIN usable b ON a.courier_key = b.courier_key AND b.opened <= a.opened AND a.opened < b.closed
  GROUP BY a.n
)
SELECT courier_key, min(opened) AS started_at, max(closed) AS ended_at, count(*) AS deliveries, max(open_then) AS most_open
FROM numbered JOIN crowd USING (n)
GROUP BY courier_key, period
