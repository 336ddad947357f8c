WITH outputs(dataset, file_name) AS (
    VALUES ('monthly', '2026 08 Aug.xlsx'), ('monthly', '2026 09 Sep.xlsx'), ('upstream', 'primary.parquet')
), expected AS (
    SELECT * FROM (SELECT DISTINCT folder FROM stored_files WHERE dataset IN ('monthly', 'upstream')), outputs
)
SELECT folder, 'freshness' AS check_name, file_name AS subject,
       CASE WHEN modified_at IS NULL THEN 'missing' WHEN modified_at < TIMESTAMP '2026-09-25 06:00:00' THEN 'stale'
            ELSE 'rewritten' END AS finding,
       if(finding = 'rewritten', 'ok', 'fail') AS severity
FROM expected LEFT JOIN stored_files USING (dataset, folder, file_name)
UNION ALL
SELECT folder, 'structure', file_name, finding, severity FROM <<stray_file_check>>
UNION ALL
SELECT folder, 'volume', stem, if(clean, 'kept', 'lost_rows'), if(clean, 'ok', 'fail')
FROM <<volume_baseline_check>> WHERE run_at <= TIMESTAMP '2026-09-25 12:00:00'
QUALIFY run_at = max(run_at) OVER (PARTITION BY folder, stem)
