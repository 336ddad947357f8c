WITH files AS (
    SELECT account, file_name, count(*) AS line_count,
           md5(string_agg(line_text || chr(10), '' ORDER BY line_id)) AS content_md5,
           regexp_extract(file_name, '^by_branch_Stok_(Value|Qty)_(.*)_sd_(.*)\.csv$', ['k', 's', 'e']) AS part
    FROM export_lines WHERE feed = 'branch' GROUP BY account, file_name
), cuts AS (
    SELECT *, part.k AS kind, <<iso_date: part.s>> AS month_start, <<iso_date: part.e>> AS cut_end,
           count(*) OVER (PARTITION BY account, month_start, cut_end) = 2 AS is_complete
    FROM files WHERE month_start IS NOT NULL AND cut_end IS NOT NULL
)
SELECT account, file_name, kind, month_start, cut_end,
       CASE WHEN NOT is_complete THEN 'incomplete'
            WHEN cut_end = max(cut_end) OVER (PARTITION BY account, month_start, is_complete) THEN 'publish'
            ELSE 'superseded' END AS verdict,
       line_count, content_md5
FROM cuts
