WITH firsts AS (
    SELECT file_name, <<report_day: order_date>> AS first_order_on FROM order_reports
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY order_date IS NULL, row_id) = 1
), named AS (
    SELECT *, 'Orders ' || strftime(first_order_on, '%y %m %b') || ' ('
              || least((day(first_order_on) + 9) // 10, 3) || ') - Order Report' AS name
    FROM firsts
)
SELECT file_name, first_order_on,
       name || coalesce('_' || nullif(row_number() OVER (PARTITION BY name ORDER BY file_name) - 1, 0), '')
           AS standard_name
FROM named
