-- Broken rules of every courier response row.
WITH f AS (
  SELECT fetched_at, page_offset, body,
         CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
              THEN body END AS j
  FROM courier_feed
),
r AS (
  SELECT fetched_at, page_offset, body, json_extract_string(j, '$._id') AS courier_id, unnest([
    CASE WHEN j IS NULL THEN 'malformed_json' END,
    CASE WHEN j IS NOT NULL AND coalesce(json_extract_string(j, '$._id'), '') = '' THEN 'missing:_id' END,
    CASE WHEN j IS NOT NULL AND json_extract_string(j, '$.name') IS NULL THEN 'missing:name' END
  ]) AS rule
  FROM f
)
SELECT fetched_at, page_offset, body, courier_id, rule FROM r WHERE rule IS NOT NULL
