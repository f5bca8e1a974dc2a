-- The first 1,000 outbox rows past the initial cursor, with the batch's new cursor.
SELECT id, event_ts, event_type, event_value, max(id) OVER () AS new_cursor
FROM (SELECT * FROM bonus_outbox WHERE id > -1 ORDER BY id LIMIT 1000)
