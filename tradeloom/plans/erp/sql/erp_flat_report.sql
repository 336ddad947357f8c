WITH headers AS (
    SELECT order_ref AS header_ref, invoice_status, effective_at AS sent_at, payment_terms,
           nullif(<<squeeze: address>>, '') AS address
    FROM erp_orders QUALIFY row_number() OVER (PARTITION BY order_ref ORDER BY row_id) = 1
), invoices AS (
    SELECT <<key: so_number>> AS order_key, max(<<iso_date: created_on>>) AS invoice_on
    FROM ledger_rows WHERE sheet = 'invoice' GROUP BY 1
), customers AS (
    SELECT upper(<<squeeze: concat(customer_name, '-', address)>>) AS master_key, customer_state AS master_state,
           customer_city AS master_city
    FROM customer_master QUALIFY row_number() OVER (PARTITION BY master_key ORDER BY row_id) = 1
), sales AS (
    SELECT erp_lines.* EXCLUDE (team), invoice_status, sent_at, payment_terms, address, qty_delivered AS quantity,
           upper(<<squeeze: concat(customer_name, '-', address)>>) AS customer_key, invoice_on
    FROM erp_lines
    LEFT JOIN headers ON header_ref IS NOT DISTINCT FROM order_ref
    LEFT JOIN invoices ON order_key = <<key: order_ref>>
    WHERE <<trim: order_status>> = 'Sales Done' AND starts_with(item_name, '[8')
      AND NOT regexp_matches(coalesce(lower(level2), ''), 'general|intercompany')
      AND NOT regexp_matches(coalesce(lower(customer_name), ''), 'arvelu|belvaru|tirsanu')
)
SELECT sales.* REPLACE (if(master_key IS NULL, customer_state, master_state) AS customer_state,
                        if(master_key IS NULL, customer_city, master_city) AS customer_city),
       if(master_key IS NULL, 'No', 'Yes') AS customer_matched
FROM sales LEFT JOIN customers ON master_key = customer_key
