SELECT line_id, account, <<iso_date: line_text[:10]>> AS sale_date,
       <<compact_date: regexp_extract(file_name, '^DAILY_SELLING_OUT_(\d{8})_', 1)>> AS window_end, file_name, line_text
FROM export_lines WHERE feed = 'daily' AND sale_date IS NOT NULL AND window_end IS NOT NULL
QUALIFY rank() OVER (PARTITION BY account, sale_date ORDER BY window_end DESC, file_name DESC) = 1
