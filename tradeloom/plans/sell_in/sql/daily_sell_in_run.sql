WITH sales(table_name, sent_on, quantity) AS MATERIALIZED (
    SELECT 'orders', CAST(sent_on AS DATE), ordered_quantity FROM <<order_report_ingest>>
    UNION ALL SELECT 'primary', sent_on, quantity FROM <<primary_sales_stack>>
), production AS (
    SELECT * FROM sales
    UNION ALL SELECT 'combined', sent_on, quantity FROM sales
    UNION ALL SELECT 'geography', NULL, 0 FROM <<order_geography>>
)
SELECT table_name, coalesce(strftime(sent_on, '%Y-%m'), 'none') AS sales_month, count(*) AS row_count,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM production
GROUP BY 1, 2
