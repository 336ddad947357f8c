WITH snapshots AS (
    SELECT *, regexp_extract(file_name, '^Selling_Out_(.*)_All_Store_', 1) AS series FROM <<store_snapshot_publish>>
), expected AS (
    SELECT folder, series, unnest([DATE '2026-09-01', DATE '2026-09-11', DATE '2026-09-21']) AS period_start,
           unnest([DATE '2026-09-10', DATE '2026-09-20', DATE '2026-09-23']) AS request_end
    FROM (SELECT DISTINCT folder, series FROM snapshots)
)
SELECT expected.*, cut_end AS covered_to
FROM expected LEFT JOIN (SELECT * FROM snapshots WHERE verdict = 'publish') USING (folder, series, period_start)
WHERE cut_end IS NULL OR cut_end < request_end
