WITH dated AS (
    SELECT file_name, <<report_day: order_date>> AS day, <<month: day>> AS month FROM order_reports
), main AS (
    SELECT file_name, month AS main_month FROM dated WHERE month IS NOT NULL GROUP BY file_name, month
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, month) = 1
)
SELECT file_name, main_month, count(*) FILTER (month = main_month) AS main_rows,
       count(*) FILTER (month <> main_month) AS other_rows, count(*) FILTER (day IS NULL) AS undated_rows,
       min(day) AS first_day, max(day) AS last_day
FROM dated LEFT JOIN main USING (file_name)
GROUP BY file_name, main_month
