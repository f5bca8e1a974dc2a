-- Outbox drained in batches of 100,000 ids in id order.
WITH n AS (SELECT id, (row_number() OVER (ORDER BY id) - 1) // 100000 AS b FROM bonus_outbox)
SELECT CAST(b + 1 AS INTEGER) AS batch_no, CAST(count(*) AS BIGINT) AS rows, min(id) AS first_id, max(id) AS last_id
FROM n GROUP BY b
