-- Periods of each loyalty account in one tier, from its rank events.
WITH parsed AS (
  SELECT id, event_ts, CASE WHEN json_valid(event_value) THEN event_value END AS v FROM bonus_outbox WHERE event_type = 'user_rank'),
events AS (
  SELECT id, event_ts, try_cast(v ->> '$.user_id' AS BIGINT) AS account_id, try_cast(v ->> '$.rank_id' AS BIGINT) AS rank_id FROM parsed
  WHERE regexp_full_match(v ->> '$.user_id', '\d+') AND regexp_full_match(v ->> '$.rank_id', '\d+')),
last AS (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY account_id, event_ts ORDER BY id DESC) = 1),
changes AS (SELECT * FROM last QUALIFY rank_id IS DISTINCT FROM lag(rank_id) OVER (PARTITION BY account_id ORDER BY event_ts))
SELECT account_id, rank_id, t.name, t.bonus_percent, event_ts,
       coalesce(lead(event_ts) OVER (PARTITION BY account_id ORDER BY event_ts), TIMESTAMP '2099-12-31 00:00:00')
FROM changes LEFT JOIN rank_tiers t ON t.id = rank_id
