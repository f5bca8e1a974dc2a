-- The last event of every user, ordered by time, event id, type, value and props (nulls first).
SELECT user_id, event_id, ts, event_type, value, props
FROM events WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST,
                           event_type DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST) = 1
