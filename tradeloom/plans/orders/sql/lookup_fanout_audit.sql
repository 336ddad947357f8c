WITH masters(lookup_name, lookup_key) AS (
    SELECT 'product', upper(item_name) FROM product_master
    UNION ALL SELECT 'postcode', <<trim: postcode>> FROM master_sheets WHERE sheet = 'postcode'
    UNION ALL SELECT 'order', order_ref FROM erp_orders
), facts(fact_name, fact_key) AS (
    SELECT 'product', upper(item_name) FROM order_reports
    UNION ALL SELECT 'postcode', <<trim: shipping_postcode>> FROM order_reports
    UNION ALL SELECT 'order', order_ref FROM erp_lines
), repeated AS (
    SELECT lookup_name, lookup_key, count(*) AS master_rows FROM masters GROUP BY ALL HAVING count(*) > 1
)
SELECT lookup_name, lookup_key, master_rows, count(fact_name) AS fact_rows,
       count(fact_name) * (master_rows - 1) AS extra_rows
FROM repeated LEFT JOIN facts ON fact_name = lookup_name AND fact_key IS NOT DISTINCT FROM lookup_key
GROUP BY lookup_name, lookup_key, master_rows
