-- Closed or cancelled orders whose final version came 24 hours or more after placement.
WITH lo AS (
  SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
)
SELECT _id AS order_key, final_status, restaurant.id AS restaurant_key, date AS placed_at,
       update_ts AS final_at, CAST((epoch_us(update_ts) - epoch_us(date)) // 3600000000 AS BIGINT) AS lag_hours,
       CAST(date AS DATE) AS settlement_date
FROM lo
WHERE final_status IN ('CLOSED', 'CANCELLED') AND update_ts >= date + INTERVAL 24 HOUR
