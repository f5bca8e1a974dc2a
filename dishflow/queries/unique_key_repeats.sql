-- Keys occurring more than once where the sources must keep them unique.
WITH cf AS (
  SELECT DISTINCT fetched_at, page_offset, body,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS j
  FROM courier_feed
),
df AS (
  SELECT DISTINCT fetched_at, page_offset, body,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS j
  FROM delivery_feed
),
keys AS (
  SELECT 'loyalty_user_per_user' AS check_name, order_user_id AS key_value
  FROM (SELECT DISTINCT id, order_user_id FROM loyalty_users)
  UNION ALL
  SELECT 'courier_per_response', strftime(fetched_at, '%Y-%m-%d %H:%M:%S.%f') || '|' || json_extract_string(j, '$._id')
  FROM cf WHERE j IS NOT NULL AND json_type(j, '$._id') = 'VARCHAR' AND json_extract_string(j, '$._id') <> ''
  UNION ALL
  SELECT 'delivery_per_response', strftime(fetched_at, '%Y-%m-%d %H:%M:%S.%f') || '|' || json_extract_string(j, '$.delivery_id')
  FROM df WHERE j IS NOT NULL AND json_type(j, '$.delivery_id') = 'VARCHAR' AND json_extract_string(j, '$.delivery_id') <> ''
  UNION ALL
  SELECT 'order_version', _id || '|' || strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f') FROM (SELECT DISTINCT * FROM order_docs)
  UNION ALL
  SELECT 'user_version', _id || '|' || strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f') FROM (SELECT DISTINCT * FROM user_docs)
  UNION ALL
  SELECT 'restaurant_version', _id || '|' || strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f') FROM (SELECT DISTINCT * FROM restaurant_docs)
)
SELECT check_name, key_value, CAST(count(*) AS BIGINT) AS occurrences FROM keys
GROUP BY check_name, key_value HAVING count(*) > 1
