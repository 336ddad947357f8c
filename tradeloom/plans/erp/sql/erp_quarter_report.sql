WITH sent AS (
    SELECT l.* EXCLUDE (customer_state, customer_city), o.row_id AS order_row_id, invoice_status,
           effective_at AS sent_at, payment_terms, <<trim: replace(o.address, chr(10), ' ')>> AS address
    FROM <<erp_pivot_unnest>> l JOIN erp_orders o ON o.order_ref IS NOT DISTINCT FROM l.order_ref
    WHERE l.order_status = 'Sales Done' AND <<quarter: created_on>> = report_quarter AND effective_at IS NOT NULL
      AND level1 IS DISTINCT FROM 'GENERAL' AND level2 IS DISTINCT FROM 'GENERAL'
      AND coalesce(l.customer_name, '') NOT IN ('PT Arvelu Ritel', 'PT Belvaru', 'CV Tirsanu')
), keyed AS (
    SELECT *, <<squeeze: regexp_replace(upper(concat(customer_name, '-', address)), '[\x00-\x1f]', '', 'g')>>
        AS customer_key
    FROM sent
), customers AS (
    SELECT <<squeeze: regexp_replace(upper(concat(customer_name, '-', address)), '[\x00-\x1f]', '', 'g')>>
        AS customer_key, customer_state, customer_city
    FROM customer_master QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY row_id) = 1
), invoices AS (
    SELECT concat(so_number, item_name) AS line_key, <<iso_date: created_on>> AS invoice_on FROM ledger_rows
    WHERE sheet = 'invoice' QUALIFY row_number() OVER (PARTITION BY line_key ORDER BY row_id) = 1
)
SELECT line_id, order_row_id, report_quarter, created_on, level1, level2, customer_state, customer_city,
       customer_name, customer_entity, salesperson, order_ref, order_status, item_name, qty_ordered,
       qty_to_deliver, qty_delivered, qty_to_invoice, qty_invoiced, invoice_status, sent_at, payment_terms, address,
       CASE WHEN payment_terms = 'CBD' THEN qty_ordered ELSE qty_delivered END AS quantity, customer_key, invoice_on
FROM keyed LEFT JOIN customers USING (customer_key) LEFT JOIN invoices ON line_key = concat(order_ref, item_name)
