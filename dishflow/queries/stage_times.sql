-- Stays of orders in each status by restaurant and month of placement.
WITH {warehouse_ctes},
entries AS (
  SELECT _id, restaurant.id AS restaurant_key, date, unnest(statuses) AS s, generate_subscripts(statuses, 1) AS i FROM lo
),
stays AS (
  SELECT _id, restaurant_key, date, s.status AS status,
         lead(s.dttm) OVER (PARTITION BY _id ORDER BY s.dttm, i) - s.dttm AS stay
  FROM entries WHERE s.status IS NOT NULL AND s.dttm IS NOT NULL
),
seconds AS (
  SELECT *, CAST(floor(epoch_us(TIMESTAMP '2000-01-01' + stay) / 1000000.0) - epoch(TIMESTAMP '2000-01-01') AS BIGINT) AS seconds,
         year(date) AS y, month(date) AS m
  FROM stays WHERE stay IS NOT NULL
),
ranked AS (
  SELECT *, cume_dist() OVER (PARTITION BY restaurant_key, y, m, status ORDER BY seconds) AS share FROM seconds
)
SELECT restaurant_key, y AS placed_year, m AS placed_month, status, count(DISTINCT _id) AS orders, count(*) AS stays,
       avg(seconds) AS mean_seconds, min(seconds) FILTER (share >= 0.5) AS median_seconds, min(seconds) FILTER (share >= 0.9) AS p90_seconds
FROM ranked GROUP BY restaurant_key, y, m, status
