-- The 10,000 smallest distinct (update_ts, _id) versions after 2025-03-01 00:00:00, with the batch's last pair.
WITH v AS (
  SELECT DISTINCT update_ts, _id FROM order_docs
  WHERE update_ts > TIMESTAMP '2025-03-01 00:00:00' OR (update_ts = TIMESTAMP '2025-03-01 00:00:00' AND _id > '')
  ORDER BY update_ts, _id LIMIT 10000
)
SELECT _id AS object_id, update_ts,
       last_value(update_ts) OVER (ORDER BY update_ts, _id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS cursor_ts,
       last_value(_id) OVER (ORDER BY update_ts, _id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS cursor_key
FROM v
