WITH noted AS (
    SELECT folder, file_name, max(row_total) AS baseline
    FROM (FROM run_counts QUALIFY noted_at = max(noted_at) OVER (PARTITION BY folder)) GROUP BY ALL
), present AS (
    FROM stored_files WHERE dataset = 'monthly' AND regexp_full_match(file_name, '\d{4} \d\d [A-Z][a-z]{2}\.xlsx')
)
SELECT folder, file_name, row_total, baseline,
       CASE WHEN file_id IS NULL THEN 'gone' WHEN row_total IS NULL THEN 'unreadable' WHEN row_total = 0 THEN 'empty'
            WHEN baseline IS NULL THEN 'new' WHEN 50 * (baseline - row_total) > baseline THEN 'lost_rows'
            ELSE 'kept' END AS finding,
       finding IN ('new', 'kept') AS passed
FROM present FULL JOIN noted USING (folder, file_name)
