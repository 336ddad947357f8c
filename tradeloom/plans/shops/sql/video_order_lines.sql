WITH lines AS (
    SELECT row_id, shop, <<trim: order_number>> AS order_number, fetched_at, <<trim: order_status>> AS order_status,
           <<trim: sku>> AS sku, <<trim: product_name>> AS product_name, <<trim: city>> AS city,
           <<trim: province>> AS province, <<truncated: <<trim: quantity>> >> AS quantity,
           <<truncated: <<trim: returned_quantity>> >> AS returned_quantity,
           <<truncated: <<trim: unit_price>> >> AS unit_price,
           <<truncated: <<trim: discount_value>> >> AS discount_value,
           <<report_time: <<trim: created_time>> >> AS created_at,
           <<report_time: <<trim: shipped_time>> >> AS shipped_at,
           <<report_time: <<trim: delivered_time>> >> AS delivered_at,
           <<report_time: <<trim: cancelled_time>> >> AS cancelled_at, file_name
    FROM video_orders
)
SELECT * EXCLUDE (file_name), quantity - returned_quantity AS net_quantity FROM lines WHERE order_number <> ''
QUALIFY rank() OVER (PARTITION BY shop, order_number ORDER BY fetched_at DESC, file_name DESC) = 1
