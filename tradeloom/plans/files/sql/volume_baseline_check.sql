WITH RECURSIVE runs AS MATERIALIZED (
    SELECT file_id, b.folder, stem, taken_at AS run_at, row_total,
           row_number() OVER (PARTITION BY b.folder, stem ORDER BY taken_at) AS place
    FROM <<backup_retention_plan>> b JOIN stored_files USING (file_id) WHERE taken_at IS NOT NULL
), judged AS (
    SELECT *, CAST(NULL AS BIGINT) AS baseline, coalesce(row_total > 0, false) AS clean FROM runs WHERE place = 1
    UNION ALL
    SELECT run.*, if(before.clean, before.row_total, before.baseline) AS last_clean,
           coalesce(run.row_total > 0 AND run.row_total >= 0.98 * coalesce(last_clean, 0), false)
    FROM judged before JOIN runs run
        ON run.folder = before.folder AND run.stem = before.stem AND run.place = before.place + 1
)
SELECT file_id, folder, stem, run_at, row_total, baseline, row_total - baseline AS row_change, clean FROM judged
