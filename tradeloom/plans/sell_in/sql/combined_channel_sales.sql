SELECT brand, category, channel, created_on, city, customer_name, order_no AS order_number, product_name, quantity,
       sent_on, sub_channel, item_type, variant_name
FROM <<primary_sales_stack>>
UNION ALL
SELECT brand, category, 'ONLINE', CAST(created_on AS DATE), shipping_city, marketplace, order_number, product_name,
       ordered_quantity, CAST(sent_on AS DATE), marketplace, item_type, variant_name
FROM <<order_report_ingest>>
