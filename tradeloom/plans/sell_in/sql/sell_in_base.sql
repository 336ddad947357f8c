WITH sources AS (
    SELECT 'STOCK' AS report_source, coalesce(<<iso_day: created_on>>, <<day_first: created_on>>) AS created_on,
           coalesce(<<iso_day: sent_on>>, <<day_first: sent_on>>) AS sent_on, do_number AS order_no, sales_type, city,
           customer_name, item_name, <<half_even: quantity>> AS quantity
    FROM ledger_rows WHERE sheet = 'stock_issue'
    UNION ALL BY NAME
    SELECT 'LEDGER' AS report_source, do_number AS order_no, * EXCLUDE (row_id, do_number)
    FROM <<deliveries_net_returns>> WHERE customer_name NOT LIKE '%EMPLOYE%'
    UNION ALL BY NAME
    SELECT 'ERP' AS report_source, created_on, CAST(sent_at AS DATE) AS sent_on, order_ref AS order_no,
           level1 AS sales_type, level2 AS sub_sales_type, replace(customer_state, ' (ID)', '') AS province,
           customer_city AS city, customer_name, payment_terms, customer_key, invoice_on, item_name,
           CAST(round_even(quantity, 0) AS BIGINT) AS quantity
    FROM <<erp_master_backfill>> WHERE sent_at >= TIMESTAMP '2025-01-01'
), products AS (
    SELECT * FROM product_master QUALIFY row_number() OVER (PARTITION BY item_name ORDER BY row_id) = 1
), areas AS (
    SELECT * FROM master_sheets WHERE sheet = 'area' AND province IS DISTINCT FROM '0'
    QUALIFY row_number() OVER (PARTITION BY province ORDER BY row_id) = 1
), channels AS (
    SELECT * FROM master_sheets WHERE sheet = 'channel'
)
SELECT created_on, sent_on, upper(order_no) AS order_no, upper(s.sales_type) AS sales_type, s.sub_sales_type,
       c.channel_group, c.channel, c.sub_channel, a.region_name, s.province, upper(s.city) AS city,
       upper(customer_name) AS customer_name, payment_terms, customer_key, invoice_on, so_number, qty_sales, revenue,
       qty_return, report_source, upper(s.item_name) AS item_name, quantity,
       brand, category, sub_category, variant_name, product_name, item_type
FROM sources s
LEFT JOIN products p ON upper(p.item_name) IS NOT DISTINCT FROM upper(s.item_name)
LEFT JOIN areas a ON a.province IS NOT DISTINCT FROM s.province
LEFT JOIN channels c
    ON c.sales_type IS NOT DISTINCT FROM upper(s.sales_type) AND c.sub_sales_type IS NOT DISTINCT FROM s.sub_sales_type
