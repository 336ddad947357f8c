-- Holds for totals that print without an exponent, as all amounts of money do.
WITH cells AS (
    SELECT row_id, [
        order_ref, customer_name, address, regexp_replace(CAST(if(total = 0, 0, total) AS VARCHAR), '\.0$', ''),
        strftime(effective_at, '%Y-%m-%d'), upper(CAST(payment_terms = 'CBD' AS VARCHAR))
    ] AS texts
    FROM erp_orders
)
SELECT row_id,
       array_to_string([
           CASE WHEN regexp_matches(t, '[,"\r\n]') THEN '"' || replace(t, '"', '""') || '"' ELSE coalesce(t, '') END
           FOR t IN texts
       ], ',') AS csv_record,
       sha256(csv_record) AS row_digest
FROM cells
