-- Rows of the delivery-side warehouse tables after a complete load.
WITH {warehouse_ctes}
SELECT 'dm_couriers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM w_couriers
UNION ALL SELECT 'dm_deliveries', CAST(count(*) AS BIGINT) FROM w_resolved
UNION ALL SELECT 'fct_deliveries', CAST(count(*) AS BIGINT) FROM w_resolved
