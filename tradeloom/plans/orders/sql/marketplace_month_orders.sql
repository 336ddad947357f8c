WITH shipped AS (
    SELECT row_id, CAST(created_on AS DATE) AS created_on, CAST(coalesce(sent_on, created_on) AS DATE) AS sent_on,
           replace(array_to_string(string_split(marketplace, '_')[2:], '_'), 'NEXUS', 'ENDORSE') AS sales_type,
           order_number, item_name, ordered_quantity AS quantity, unit_price, shipping_postcode
    FROM <<order_report_ingest>>
    WHERE <<trim: order_status>> IN ('DELIVERED', 'DISPATCHED')
), places AS (
    SELECT <<trim: postcode>> AS code, province, city FROM master_sheets
    WHERE sheet = 'postcode' AND code <> '' QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_id) = 1
), channels AS (
    SELECT <<trim: sales_type>> AS type_key, channel_group, channel, sub_channel FROM master_sheets
    WHERE sheet = 'channel'
)
SELECT s.row_id, <<month: sent_on>> AS sales_month, created_on, sent_on, sales_type, order_number, s.item_name,
       quantity, unit_price, coalesce(province, '-') AS province, coalesce(city, '-') AS city,
       channel_group, channel, sub_channel, upper(brand) AS brand, upper(category) AS category,
       upper(sub_category) AS sub_category, upper(variant_name) AS variant_name,
       upper(product_name) AS product_name, upper(item_type) AS item_type
FROM shipped s
LEFT JOIN places ON code = shipping_postcode
LEFT JOIN channels ON type_key = sales_type
LEFT JOIN product_master p ON upper(p.item_name) = s.item_name
WHERE sent_on IS NOT NULL AND (p.row_id IS NULL OR upper(p.item_type) IN ('ACTIVITY', 'REGULER'))
