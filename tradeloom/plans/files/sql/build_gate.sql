WITH units AS (
    SELECT folder, max(modified_at) FILTER (file_name = 'erp.parquet') AS erp_at,
           max(modified_at) FILTER (file_name = 'orders.parquet') AS orders_at,
           max(modified_at) FILTER (file_name = 'ledger.parquet') AS ledger_at,
           max(modified_at) FILTER (file_name = 'primary.parquet') AS built_at
    FROM stored_files WHERE dataset = 'upstream' GROUP BY folder
)
SELECT folder,
       concat_ws(',', if(erp_at >= '2026-09-25 09:00:00', NULL, 'erp'),
                 if(orders_at >= '2026-09-25 04:00:00', NULL, 'orders'),
                 if(ledger_at >= '2026-09-24 06:00:00', NULL, 'ledger')) AS stale_inputs,
       greatest(erp_at, orders_at, ledger_at) AS newest_input_at, built_at,
       CASE WHEN stale_inputs <> '' THEN 'wait' WHEN built_at >= newest_input_at THEN 'done' ELSE 'run' END AS verdict
FROM units
