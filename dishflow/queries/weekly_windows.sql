-- Per weekly response: window, deliveries fetched, deliveries in the window over all responses, fetched ones outside, Sundays.
WITH d AS ({delivery_fields}),
r AS (SELECT * FROM d WHERE is_object AND json_type(j, '$.delivery_id') = 'VARCHAR' AND delivery_id <> ''),
resp AS (
  SELECT DISTINCT fetched_at, CAST(CAST(fetched_at AS DATE) AS TIMESTAMP) - INTERVAL 7 DAY AS window_start,
         CAST(CAST(fetched_at AS DATE) AS TIMESTAMP) AS window_end
  FROM delivery_feed
)
SELECT p.fetched_at, p.window_start, p.window_end,
       CAST((SELECT count(DISTINCT delivery_id) FROM r WHERE r.fetched_at = p.fetched_at) AS BIGINT) AS fetched,
       CAST((SELECT count(DISTINCT delivery_id) FROM r WHERE r.order_ts >= p.window_start AND r.order_ts < p.window_end)
            AS BIGINT) AS in_window,
       CAST((SELECT count(DISTINCT delivery_id) FROM r WHERE r.fetched_at = p.fetched_at
             AND (r.order_ts < p.window_start OR r.order_ts >= p.window_end)) AS BIGINT) AS outside,
       CAST((SELECT count(DISTINCT delivery_id) FROM r WHERE r.order_ts >= p.window_start AND r.order_ts < p.window_end
             AND dayofweek(r.order_ts) = 0) AS BIGINT) AS sundays
FROM resp p
