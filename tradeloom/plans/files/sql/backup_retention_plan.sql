WITH backups AS (
    SELECT file_id, folder, <<backup_time: regexp_extract(file_name, '.-(\d{8}-\d{4})\.parquet$', 1)>> AS taken_at,
           CASE WHEN taken_at IS NOT NULL THEN left(file_name, -22) END AS stem
    FROM stored_files WHERE dataset = 'backup'
)
SELECT file_id, folder, stem, taken_at,
       CASE WHEN taken_at IS NOT NULL
            THEN CAST(row_number() OVER (PARTITION BY folder, stem ORDER BY taken_at DESC) AS INTEGER) END AS newest_rank,
       taken_at IS NULL OR newest_rank <= 3 AS keep_by_count,
       taken_at IS NULL OR newest_rank = 1 OR taken_at >= TIMESTAMP '2026-09-22 12:00:00' AS keep_by_age
FROM backups
