SELECT dataset, folder, count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       max(modified_at) AS newest_at, first(file_name ORDER BY modified_at DESC, file_name) AS newest_file,
       epoch(TIMESTAMP '2026-09-25 12:00:00' - newest_at) / 3600 AS age_hours,
       CASE WHEN age_hours > 36 THEN 'red' WHEN age_hours > 20 THEN 'yellow' ELSE 'green' END AS light
FROM stored_files
GROUP BY dataset, folder
