WITH products AS (
    SELECT <<key: item_name>> AS item_key, brand FROM product_master
    QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY row_id) = 1
)
SELECT row_id, file_name, <<key: marketplace>> AS marketplace, order_number, <<report_time: order_date>> AS created_on,
       <<truncated: ordered_quantity>> AS quantity, brand
FROM order_reports LEFT JOIN products ON item_key = <<key: item_name>>
WHERE marketplace NOT ILIKE '%int%' AND <<trim: marketplace>> <> ''
