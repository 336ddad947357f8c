SELECT sales_month, created_on, sent_on,
       coalesce(COLUMNS(['order_no', 'sales_type', 'sub_sales_type', 'channel_group', 'channel', 'sub_channel',
                         'region_name', 'province', 'city', 'customer_name', 'payment_terms', 'customer_key']), ''),
       invoice_on, coalesce(so_number, '') AS so_number, coalesce(COLUMNS(['qty_sales', 'revenue', 'qty_return']), 0),
       report_source, coalesce(item_name, '') AS item_name, coalesce(quantity, 0) AS quantity,
       coalesce(COLUMNS(['brand', 'category', 'sub_category', 'variant_name', 'product_name', 'item_type']), '')
FROM <<monthly_sell_in>>
