SELECT order_number, item_upc, count(*) AS row_count, count(*) - 1 AS extra_rows,
       count(DISTINCT file_name) AS file_count, min(row_id) AS first_row_id,
       count(*) - count(<<report_day: order_date>>) AS undated_rows,
       count(DISTINCT [ordered_quantity, unit_price]) > 1 AS conflicting
FROM order_reports
GROUP BY order_number, item_upc HAVING count(*) > 1
