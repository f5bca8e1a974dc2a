-- Per user: event id, time and props of the first event; type and value of the last; updates after the first.
WITH e AS (
  SELECT *,
    row_number() OVER (PARTITION BY user_id ORDER BY ts ASC NULLS FIRST, event_id ASC NULLS FIRST,
                       event_type ASC NULLS FIRST, value ASC NULLS FIRST, props ASC NULLS FIRST) AS first_rank,
    row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST,
                       event_type DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST) AS last_rank,
    count(*) OVER (PARTITION BY user_id) AS n
  FROM events WHERE user_id IS NOT NULL
)
SELECT f.user_id, f.event_id AS first_event_id, f.ts AS first_ts, f.props, l.event_type, l.value,
       CAST(f.n - 1 AS BIGINT) AS updates
FROM e f JOIN e l ON l.user_id = f.user_id AND l.last_rank = 1
WHERE f.first_rank = 1
