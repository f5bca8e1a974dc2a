-- Rows and id cursor of each loyalty staging table after a complete load.
SELECT 'bonussystem_ranks' AS table_name, CAST(count(DISTINCT id) AS BIGINT) AS rows, max(id) AS cursor FROM rank_tiers
UNION ALL
SELECT 'bonussystem_users', CAST(count(DISTINCT id) AS BIGINT), max(id) FROM loyalty_users
UNION ALL
SELECT 'bonussystem_events', CAST(count(DISTINCT id) AS BIGINT), max(id) FROM bonus_outbox
