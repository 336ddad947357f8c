WITH lines AS (
    SELECT typed.* FROM <<order_report_ingest>> typed JOIN order_reports raw USING (row_id)
    QUALIFY typed.order_number = '' OR rank() OVER (
        PARTITION BY <<trim: raw.marketplace>>, raw.order_number ORDER BY raw.landed_at DESC, raw.file_name DESC
    ) = 1
)
SELECT CAST(created_on AS DATE) AS order_day, <<trim: marketplace>> AS marketplace,
       <<trim: order_status>> AS order_status, coalesce(brand, '-') AS brand, coalesce(category, '-') AS category,
       coalesce(product_name, '-') AS product_name, count(*) AS line_count,
       CAST(sum(ordered_quantity) AS BIGINT) AS quantity,
       CAST(sum(ordered_quantity * unit_price) AS BIGINT) AS gross_revenue,
       CAST(sum(discount_value) AS BIGINT) AS discount, gross_revenue - discount AS net_revenue,
       count(delivered_on - created_on) AS delivered_lines,
       CAST(coalesce(sum(CAST(delivered_on AS DATE) - CAST(created_on AS DATE)), 0) AS BIGINT) AS delivery_days
FROM lines
GROUP BY 1, 2, 3, 4, 5, 6
