WITH files AS (
    SELECT shop, file_name, count(*) AS row_count,
           regexp_extract(file_name, '^Order\.all\.(\d{8})_(\d{8})', ['s', 'e']) AS part
    FROM shop_orders WHERE NOT contains(file_name, '$') GROUP BY shop, file_name
), periods AS (
    SELECT shop, file_name, row_count, <<compact_date: part.s>> AS period_start, <<compact_date: part.e>> AS period_end
    FROM files
)
SELECT *, CASE WHEN period_start IS NULL OR period_end IS NULL THEN 'unnamed'
               WHEN period_end < max(period_end) OVER (PARTITION BY shop, period_start) THEN 'superseded'
               ELSE 'current' END AS verdict
FROM periods
