SELECT *, row_number() OVER (
    PARTITION BY report_quarter ORDER BY quantity DESC, customer_name NULLS LAST, address NULLS LAST) AS work_rank
FROM (
    SELECT report_quarter, customer_name, address, count(*) AS row_count, sum(coalesce(quantity, 0)) AS quantity,
           min(created_on) AS first_order, max(created_on) AS last_order
    FROM <<erp_quarter_report>> WHERE customer_state IS NULL OR customer_city IS NULL GROUP BY 1, 2, 3
)
