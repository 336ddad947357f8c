WITH places AS (
    SELECT order_number, standard_province, standard_city FROM <<order_geography>> WHERE standard_city <> '-'
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY standard_province, standard_city) = 1
)
SELECT <<month: sent_on>> AS sales_month, coalesce(standard_province, '-') AS standard_province,
       coalesce(standard_city, '-') AS standard_city, coalesce(brand, '-') AS brand,
       count(*) AS row_count, count(DISTINCT order_number) AS order_count,
       CAST(sum(ordered_quantity) AS BIGINT) AS quantity, CAST(sum(ordered_quantity * unit_price) AS BIGINT) AS revenue
FROM <<order_report_ingest>> LEFT JOIN places USING (order_number)
WHERE <<trim: order_status>> IN ('DELIVERED', 'DISPATCHED') AND sent_on IS NOT NULL
GROUP BY 1, 2, 3, 4
