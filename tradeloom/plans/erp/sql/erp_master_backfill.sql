SELECT * REPLACE (
    upper(nullif(level1, '')) AS level1, upper(nullif(level2, '')) AS level2,
    upper(nullif(customer_state, '')) AS customer_state, upper(nullif(customer_city, '')) AS customer_city,
    upper(nullif(customer_name, '')) AS customer_name, upper(nullif(customer_entity, '')) AS customer_entity,
    upper(nullif(salesperson, '')) AS salesperson, upper(nullif(item_name, '')) AS item_name,
    upper(nullif(order_status, '')) AS order_status, upper(nullif(invoice_status, '')) AS invoice_status,
    upper(nullif(address, '')) AS address, upper(nullif(payment_terms, '')) AS payment_terms,
    upper(nullif(customer_key, '')) AS customer_key
)
FROM <<erp_quarter_report>>
