-- Seconds shared by the placement time of two or more orders (latest versions).
WITH lo AS (
  SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
)
SELECT date AS ts, CAST(count(*) AS BIGINT) AS orders, min(_id) AS min_order_key
FROM lo GROUP BY date HAVING count(*) >= 2
