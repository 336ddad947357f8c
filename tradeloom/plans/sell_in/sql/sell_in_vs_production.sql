-- Before the first publication, when production is empty.
SELECT sales_month, report_source, count(*) AS draft_rows, CAST(0 AS BIGINT) AS production_rows,
       CAST(sum(quantity) AS BIGINT) AS draft_quantity, CAST(0 AS BIGINT) AS production_quantity,
       CAST(sum(qty_sales) AS BIGINT) AS draft_qty_sales, CAST(0 AS BIGINT) AS production_qty_sales,
       CAST(sum(qty_return) AS BIGINT) AS draft_qty_return, CAST(0 AS BIGINT) AS production_qty_return,
       CAST(sum(revenue) AS BIGINT) AS draft_revenue, CAST(0 AS BIGINT) AS production_revenue,
       'DIFF' AS verdict
FROM <<primary_sales_stack>> GROUP BY 1, 2
