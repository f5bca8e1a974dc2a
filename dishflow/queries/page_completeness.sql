-- Per API response: rows, pages, last page and whether pages are 0, 50, ... with only the last one short.
WITH feeds AS (
  SELECT 'couriers' AS feed, fetched_at, page_offset FROM courier_feed
  UNION ALL
  SELECT 'deliveries' AS feed, fetched_at, page_offset FROM delivery_feed
),
pages AS (
  SELECT feed, fetched_at, page_offset, count(*) AS n FROM feeds GROUP BY ALL
),
resp AS (
  SELECT feed, fetched_at, sum(n) AS rows, count(*) AS pages, max(page_offset) AS last_offset,
         arg_max(n, page_offset) AS last_page_rows, min(page_offset) AS first_offset,
         sum(CASE WHEN page_offset % 50 <> 0 THEN 1 ELSE 0 END) AS misaligned,
         sum(CASE WHEN n <> 50 THEN 1 ELSE 0 END) AS short_pages, max(n) AS max_rows
  FROM pages GROUP BY feed, fetched_at
)
SELECT feed, fetched_at, CAST(rows AS BIGINT) AS rows, CAST(pages AS BIGINT) AS pages,
       CAST(last_offset AS INTEGER) AS last_offset, CAST(last_page_rows AS BIGINT) AS last_page_rows,
       first_offset = 0 AND misaligned = 0 AND last_offset = (pages - 1) * 50 AND max_rows <= 50
       AND last_page_rows >= 1 AND (short_pages = 0 OR (short_pages = 1 AND last_page_rows < 50)) AS complete
FROM resp
