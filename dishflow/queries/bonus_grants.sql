-- Bonuses granted per order beside what the account's tier at that moment allows.
WITH sales AS ({product_sales}),
ranks(account_id, rank_id, rank_name, bonus_percent, active_from, active_to) AS ({rank_history}),
s AS (SELECT order_key, sum(total_sum) AS t, sum(bonus_grant) AS g FROM sales GROUP BY order_key),
p AS (
  SELECT id, event_ts, CASE WHEN json_valid(event_value) THEN event_value END AS v FROM bonus_outbox WHERE event_type = 'bonus_transaction'
),
e AS (
  SELECT v ->> '$.order_id' AS order_key, event_ts AS granted_at,
         CASE WHEN regexp_full_match(v ->> '$.user_id', '\d+') THEN try_cast(v ->> '$.user_id' AS BIGINT) END AS account_id
  FROM p WHERE json_type(v) = 'OBJECT' AND v ->> '$.order_id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY v ->> '$.order_id' ORDER BY id DESC) = 1
),
j AS (
  SELECT s.order_key, e.account_id, granted_at, rank_id, bonus_percent, t, g, CAST(t * bonus_percent / 100 AS DECIMAL(38,10)) AS due
  FROM s LEFT JOIN e ON e.order_key = s.order_key
  LEFT JOIN ranks r ON r.account_id = e.account_id AND active_from <= granted_at AND granted_at < active_to
)
SELECT order_key, account_id, granted_at, rank_id, bonus_percent, CAST(t AS DECIMAL(14,2)), CAST(g AS DECIMAL(14,2)),
       CAST(due AS DECIMAL(14,2)), CAST(g - CAST(due AS DECIMAL(14,2)) AS DECIMAL(14,2))
FROM j
