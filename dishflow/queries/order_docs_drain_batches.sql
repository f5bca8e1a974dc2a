-- Order document versions drained in batches of 10,000 distinct (update_ts, _id) pairs.
WITH v AS (
  SELECT DISTINCT update_ts, _id FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'
),
n AS (
  SELECT *, (row_number() OVER (ORDER BY update_ts, _id) - 1) // 10000 AS b FROM v
),
ends AS (
  SELECT b, update_ts, _id,
         row_number() OVER (PARTITION BY b ORDER BY update_ts, _id) AS first_rank,
         row_number() OVER (PARTITION BY b ORDER BY update_ts DESC, _id DESC) AS last_rank
  FROM n
)
SELECT CAST(f.b + 1 AS INTEGER) AS batch_no, CAST((SELECT count(*) FROM n WHERE n.b = f.b) AS BIGINT) AS rows,
       f.update_ts AS first_ts, f._id AS first_key, l.update_ts AS last_ts, l._id AS last_key
FROM ends f JOIN ends l ON l.b = f.b AND l.last_rank = 1
WHERE f.first_rank = 1
