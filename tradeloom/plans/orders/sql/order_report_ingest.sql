WITH kept AS (
    SELECT row_id, regexp_replace(coalesce(COLUMNS(* EXCLUDE (row_id, landed_at)), ''), '\r?\n', ' ', 'g')
    FROM order_reports
    WHERE marketplace NOT ILIKE '%int%' AND <<trim: marketplace>> <> ''
      AND file_name IN (SELECT file_name FROM <<order_report_validation>> WHERE accepted)
), products AS (
    SELECT <<key: item_name>> AS item_key, * EXCLUDE (row_id, item_name) FROM product_master
    WHERE item_key <> '' QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY row_id) = 1
)
SELECT row_id, upper(file_name) AS file_name, upper(marketplace) AS marketplace,
       <<report_time: order_date>> AS created_on,
       <<report_time: coalesce(nullif(delivery_date, ''), nullif(dispatch_date, ''), scheduled_date)>> AS sent_on,
       order_number, item_upc, upper(item_name) AS item_name, upper(order_status) AS order_status,
       upper(customer_name) AS customer_name, upper(shipping_city) AS shipping_city, shipping_postcode,
       <<truncated: ordered_quantity>> AS ordered_quantity, <<truncated: unit_price>> AS unit_price,
       <<truncated: discount_value>> AS discount_value,
       brand, category, sub_category, variant_name, product_name, item_type,
       <<report_time: dispatch_date>> AS dispatched_on, <<report_time: delivery_date>> AS delivered_on
FROM kept LEFT JOIN products ON item_key = upper(kept.item_name)
