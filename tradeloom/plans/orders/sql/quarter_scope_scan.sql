SELECT row_id, standard_name, order_number, order_date, item_name, ordered_quantity
FROM order_reports JOIN <<order_report_naming>> USING (file_name)
WHERE regexp_matches(standard_name, '26 07 Jul|26 08 Aug|26 09 Sep|26 06 Jun \(3\)')
