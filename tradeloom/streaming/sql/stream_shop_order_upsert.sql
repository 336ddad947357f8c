SELECT row_id, shop, order_number, exported_ts, file_name, order_status, sku, <<thousands: ordered_qty>> AS units
FROM shop_orders WHERE NOT contains(file_name, '$') AND order_number <> 'order_number'
QUALIFY rank() OVER (PARTITION BY shop, order_number ORDER BY exported_ts DESC, file_name DESC) = 1
