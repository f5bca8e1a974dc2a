-- Couriers seen under two or more names across responses.
WITH {warehouse_ctes},
per AS (
  SELECT courier_id, count(DISTINCT courier_name) AS names,
         arg_min(courier_name, {'t': fetched_at, 'p': page_offset}) AS first_name,
         arg_max(courier_name, {'t': fetched_at, 'p': page_offset}) AS last_name
  FROM w_valid_couriers GROUP BY courier_id HAVING count(DISTINCT courier_name) >= 2
)
SELECT p.courier_id, CAST(p.names AS BIGINT) AS names, p.first_name, p.last_name,
       (SELECT min(v.fetched_at) FROM w_valid_couriers v WHERE v.courier_id = p.courier_id AND v.courier_name <> p.first_name)
         AS renamed_at
FROM per p
