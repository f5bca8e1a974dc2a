-- Objects and pages staged from the courier service after reading every response up to its first empty page.
WITH feeds AS (
  SELECT 'deliverysystem_couriers' AS table_name, fetched_at, page_offset, body FROM courier_feed
  UNION ALL
  SELECT 'deliverysystem_deliveries', fetched_at, page_offset, body FROM delivery_feed
),
aligned AS (SELECT DISTINCT table_name, fetched_at, page_offset FROM feeds WHERE page_offset % 50 = 0),
cand AS (
  SELECT table_name, fetched_at, page_offset + 50 AS page_offset FROM aligned
  UNION SELECT DISTINCT table_name, fetched_at, 0 FROM feeds
),
gaps AS (SELECT * FROM cand EXCEPT SELECT * FROM aligned),
first_gap AS (SELECT table_name, fetched_at, min(page_offset) AS fe FROM gaps GROUP BY table_name, fetched_at),
pages AS (
  SELECT a.* FROM aligned a JOIN first_gap g ON g.table_name = a.table_name AND g.fetched_at = a.fetched_at
  WHERE a.page_offset < g.fe
),
objs AS (
  SELECT f.table_name,
         CASE WHEN json_valid(f.body) AND json_type(CASE WHEN json_valid(f.body) THEN f.body END) = 'OBJECT'
              THEN f.body END AS j
  FROM feeds f JOIN pages p ON p.table_name = f.table_name AND p.fetched_at = f.fetched_at AND p.page_offset = f.page_offset
),
keys AS (
  SELECT table_name, CASE WHEN table_name = 'deliverysystem_couriers'
                          THEN CASE WHEN json_type(j, '$._id') = 'VARCHAR' THEN json_extract_string(j, '$._id') END
                          ELSE CASE WHEN json_type(j, '$.delivery_id') = 'VARCHAR' THEN json_extract_string(j, '$.delivery_id') END
                     END AS k
  FROM objs WHERE j IS NOT NULL
)
SELECT p.table_name, CAST((SELECT count(DISTINCT k) FROM keys WHERE keys.table_name = p.table_name AND k <> '') AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS pages
FROM pages p GROUP BY p.table_name
