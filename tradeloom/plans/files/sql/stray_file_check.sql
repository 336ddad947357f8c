WITH findings AS (
    SELECT file_id, folder, file_name,
           CASE WHEN starts_with(file_name, '~$') THEN 'lock'
                WHEN regexp_full_match(file_name, '\d{4} Report\.xlsx') THEN 'yearly'
                WHEN NOT regexp_full_match(file_name, '\d{4} \d\d [A-Z][a-z][a-z]\.xlsx') THEN 'stray'
                WHEN row_total IS NULL THEN 'unreadable' WHEN row_total = 0 THEN 'empty' ELSE 'monthly' END AS finding,
           CASE finding WHEN 'lock' THEN 'warn' WHEN 'yearly' THEN 'ok' WHEN 'monthly' THEN 'ok' ELSE 'fail' END
               AS severity
    FROM stored_files WHERE dataset = 'monthly' AND file_name ILIKE '%.xlsx'
)
SELECT *, bool_and(severity <> 'fail') OVER (PARTITION BY folder) AS folder_ok FROM findings
