WITH products AS (
    SELECT <<key: item_name>> AS item_key, product_name FROM product_master
    QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY row_id) = 1
), moves(item_name, sales_month, units_in, units_on) AS (
    SELECT item_name, <<month: ordered_at + INTERVAL 7 HOUR>>, coalesce(qty_delivered, 0), 0
    FROM erp_lines WHERE <<trim: order_status>> = 'Sales Done'
    UNION ALL
    SELECT item_name, <<month: <<sale_day: sale_date>> >>, 0, <<units: total>>
    FROM distributor_rows WHERE edition = 'current'
), totals AS (
    SELECT coalesce(product_name, '-') AS product_name, sales_month, sum(units_in) AS sell_in,
           CAST(sum(units_on) AS DOUBLE) AS sell_through
    FROM moves LEFT JOIN products ON item_key = <<key: item_name>> WHERE sales_month IS NOT NULL GROUP BY 1, 2
)
SELECT *, sum(sell_in - sell_through) OVER (PARTITION BY product_name ORDER BY sales_month) AS running_gap FROM totals
