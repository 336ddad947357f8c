WITH named AS (
    SELECT *, regexp_extract(file_name, '^B2C_Order_Report_(.{10})_sd_(.{10})_.*\.csv$', ['s', 'e']) AS part
    FROM stored_files
    WHERE dataset = 'order_drops' AND modified_at BETWEEN '2026-09-25 04:00:00' AND '2026-09-25 12:00:00'
)
SELECT folder, <<iso_date: part.s>> AS period_start, <<iso_date: part.e>> AS period_end, file_id, file_name,
       modified_at, count(*) OVER (PARTITION BY folder, part) AS candidates
FROM named WHERE period_start IS NOT NULL AND period_end IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY folder, part ORDER BY modified_at DESC, file_id) = 1
