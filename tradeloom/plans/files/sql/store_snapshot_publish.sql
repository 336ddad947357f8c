WITH named AS (
    SELECT *, regexp_extract(file_name, '^Selling_Out_(Value|Qty)_(.+)_All_Store_(.{10})_sd_(.{10})\.csv$',
                             ['k', 'c', 's', 'e']) AS part
    FROM stored_files WHERE dataset = 'store_cuts' AND NOT contains(lower(file_name), 'all_category')
), cuts AS (
    SELECT *, <<iso_date: part.s>> AS period_start, <<iso_date: part.e>> AS cut_end,
           CASE WHEN day(period_start) NOT IN (1, 11, 21) THEN 'off_period'
                WHEN cut_end > <<period_end: period_start>> THEN 'invalid' END AS fault
    FROM named WHERE period_start IS NOT NULL AND cut_end IS NOT NULL
)
SELECT file_id, folder, file_name, period_start, cut_end,
       coalesce(fault, if(cut_end = max(cut_end) OVER (PARTITION BY folder, part.k, part.c, period_start, fault),
                          'publish', 'superseded')) AS verdict,
       CASE WHEN verdict = 'publish' THEN 'daily_sell_out_' || lower(part.k) END AS target_folder
FROM cuts
