SELECT row_id, source_file, sheet_name, distributor, <<iso_day: sale_date>> AS sale_date, customer_name, store_type,
       item_name, salesman, supervisor, city, coalesce(<<numeral: total>>, 0) AS total
FROM (SELECT row_id, <<one_line: COLUMNS(* EXCLUDE (row_id))>> FROM distributor_rows WHERE edition = 'current')
