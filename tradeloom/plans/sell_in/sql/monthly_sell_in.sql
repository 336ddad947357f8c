WITH sales AS (
    SELECT * FROM <<sell_in_base>> WHERE sent_on IS NOT NULL
    UNION ALL BY NAME
    SELECT 'MARKETPLACE' AS report_source, order_number AS order_no, sales_type AS customer_name,
           * EXCLUDE (row_id, sales_month, order_number, unit_price)
    FROM <<marketplace_month_orders>> WHERE channel_group = 'ONLINE'
)
SELECT <<month: sent_on>> AS sales_month,
       CASE WHEN channel_group IS DISTINCT FROM 'ONLINE' THEN 'Offline'
            WHEN day(sent_on) <= 15 THEN 'Online (1)' ELSE 'Online (2)' END AS slice_name,
       *
FROM sales
