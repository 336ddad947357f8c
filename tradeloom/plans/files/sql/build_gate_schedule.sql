WITH RECURSIVE seen AS (
    SELECT folder, slot_at,
           max(modified_at) FILTER (modified_at <= slot_at AND file_name = 'erp.parquet') AS erp_at,
           max(modified_at) FILTER (modified_at <= slot_at AND file_name = 'orders.parquet') AS orders_at,
           max(modified_at) FILTER (modified_at <= slot_at AND file_name = 'ledger.parquet') AS ledger_at,
           max(modified_at) FILTER (modified_at <= slot_at AND file_name = 'primary.parquet') AS primary_at
    FROM stored_files, generate_series(TIMESTAMP '2026-09-25 09:00', TIMESTAMP '2026-09-25 12:00', INTERVAL 1 HOUR) s(slot_at)
    WHERE dataset = 'upstream' GROUP BY ALL
), slots AS (
    SELECT folder, slot_at, primary_at, greatest(erp_at, orders_at, ledger_at) AS newest_input_at,
           concat_ws(',', if(erp_at >= slot_at - INTERVAL 3 HOUR, NULL, 'erp'),
                     if(orders_at >= slot_at - INTERVAL 8 HOUR, NULL, 'orders'),
                     if(ledger_at >= slot_at - INTERVAL 30 HOUR, NULL, 'ledger')) AS stale_inputs
    FROM seen
), replay AS (
    SELECT folder, slot_at, stale_inputs, newest_input_at, primary_at AS built_at, 'run' AS verdict, slot_at AS ran_at
    FROM slots WHERE hour(slot_at) = 9
    UNION ALL
    SELECT s.folder, s.slot_at, s.stale_inputs, s.newest_input_at, greatest(s.primary_at, r.ran_at) AS built,
           CASE WHEN s.stale_inputs <> '' THEN if(hour(s.slot_at) = 12, 'fail', 'wait')
                WHEN built >= s.newest_input_at THEN 'done' ELSE 'run' END AS decided,
           if(decided = 'run', s.slot_at, r.ran_at)
    FROM replay r JOIN slots s ON s.folder = r.folder AND s.slot_at = r.slot_at + INTERVAL 1 HOUR
)
SELECT * EXCLUDE (ran_at) FROM replay
