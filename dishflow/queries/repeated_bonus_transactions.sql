-- Orders named by two or more readable bonus transactions; payloads are compared as minified JSON text, which
-- agrees with comparing parsed JSON whenever re-sent payloads keep their key order and number spelling.
WITH ev AS (
  SELECT id, CASE WHEN json_valid(event_value) AND json_type(CASE WHEN json_valid(event_value) THEN event_value END) = 'OBJECT'
                  THEN event_value END AS j
  FROM bonus_outbox WHERE event_type = 'bonus_transaction'
),
named AS (
  SELECT id, json_extract_string(j, '$.order_id') AS order_id, json(j) AS payload FROM ev
  WHERE j IS NOT NULL AND json_extract_string(j, '$.order_id') IS NOT NULL
)
SELECT order_id, CAST(count(*) AS BIGINT) AS events, min(id) AS first_id, max(id) AS kept_id,
       count(DISTINCT payload) = 1 AS identical
FROM named GROUP BY order_id HAVING count(*) >= 2
