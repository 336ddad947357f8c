WITH named AS (
    SELECT *, regexp_extract(file_name, '^by_branch_Selling_Out_(Value|Qty)_(.*)_sd_(.*)\.csv$', ['k', 's', 'e']) AS part
    FROM export_lines WHERE feed = 'branch'
), lines AS (
    SELECT *, part.k AS kind, <<iso_date: part.s>> AS month_start, <<iso_date: part.e>> AS cut_end,
           min(line_id) FILTER (starts_with(line_text, 'kode_branch|branch_name|tgl|plu|descp|'))
               OVER (PARTITION BY account, file_name) AS header_id
    FROM named
), pairs AS (
    SELECT account, month_start, cut_end, bool_and(header_id IS NOT NULL) AS has_headers
    FROM lines WHERE cut_end IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT kind) = 2
    QUALIFY cut_end = max(cut_end) OVER (PARTITION BY account, month_start)
), data AS (
    SELECT account, month_start, kind, string_split(line_text, '|') AS f,
           regexp_extract(lower(f[3]), '^(\d\d)-([a-z]{3})-(\d\d)$', ['d', 'm', 'y']) AS day
    FROM lines JOIN pairs USING (account, month_start, cut_end)
    WHERE has_headers AND line_id > header_id AND line_text <> '' AND coalesce(f[5], '') NOT ILIKE '%plu k%'
), spelled AS (
    SELECT *, day.d || ' ' || CASE day.m WHEN 'mei' THEN 'may' WHEN 'agu' THEN 'aug' WHEN 'okt' THEN 'oct'
        WHEN 'nop' THEN 'nov' WHEN 'des' THEN 'dec' ELSE day.m END || ' 20' || day.y AS wordy
    FROM data
), dated AS (
    SELECT *, <<wordy_date: wordy>> AS sale_date, coalesce(<<exact: f[6]>>, 0) AS measure FROM spelled
    QUALIFY bool_and(sale_date IS NOT NULL) OVER (PARTITION BY account, month_start)
)
SELECT account, month_start, sale_date, f[2] AS branch_name, f[5] AS product,
       CAST(CAST(sum(if(kind = 'Value', measure, 0)) AS VARCHAR) AS DOUBLE) AS value_idr,
       CAST(CAST(sum(if(kind = 'Qty', measure, 0)) AS VARCHAR) AS DOUBLE) AS value_qty
FROM dated WHERE f[2] <> '' AND f[5] <> ''
GROUP BY 1, 2, 3, 4, 5 HAVING value_idr <> value_qty
