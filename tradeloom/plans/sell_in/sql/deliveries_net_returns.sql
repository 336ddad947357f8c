WITH first_returns AS (
    SELECT * FROM ledger_rows WHERE sheet = 'return' AND created_on IS DISTINCT FROM 'Date'
    QUALIFY row_number() OVER (PARTITION BY do_number, customer_name, item_name ORDER BY row_id) = 1
), deliveries AS (
    SELECT * REPLACE (<<trim: created_on>> AS created_on, <<trim: sent_on>> AS sent_on),
           list_reduce([printf('%02d. ', n) FOR n IN range(1, 12)], lambda rest, number: replace(rest, number, ''),
                       sales_type) AS unnumbered
    FROM ledger_rows WHERE sheet = 'delivery'
), netted AS (
    SELECT d.row_id,
           coalesce(<<day_first: d.created_on>>, <<iso_date: d.created_on>>, <<wordy_date: d.created_on>>) AS created_on,
           coalesce(<<day_first: d.sent_on>>, <<iso_date: d.sent_on>>, <<wordy_date: d.sent_on>>) AS sent_on,
           d.so_number, d.do_number,
           upper(replace(replace(unnumbered, 'Ecommerce - Klip', 'KlipShop'), 'Ecommerce - ', '')) AS sales_type,
           upper(d.customer_name) AS customer_name, upper(d.city) AS city, upper(d.item_name) AS item_name,
           <<half_even: replace(d.quantity, ',', '')>> AS qty_sales, <<half_even: replace(d.price, ',', '')>> AS revenue,
           coalesce(<<half_even: replace(r.quantity, ',', '')>>, 0) AS qty_return
    FROM deliveries d LEFT JOIN first_returns r
        ON r.do_number IS NOT DISTINCT FROM d.do_number AND r.customer_name IS NOT DISTINCT FROM d.customer_name
       AND r.item_name IS NOT DISTINCT FROM d.item_name
), unrepeated AS (
    SELECT * FROM netted WHERE sales_type IS NOT NULL AND customer_name IS DISTINCT FROM 'PT ARVELU NIAGA'
    QUALIFY row_number() OVER (PARTITION BY do_number || item_name ORDER BY row_id) = 1
)
SELECT *, qty_sales - qty_return AS quantity FROM unrepeated
WHERE NOT contains(coalesce(customer_name, ''), 'ARVELU RITEL') AND sales_type <> 'SALES TYPE'
