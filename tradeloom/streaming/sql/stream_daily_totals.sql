SELECT <<report_day: order_date>> AS order_day, coalesce(<<key: marketplace>>, '') AS marketplace,
       count(*) AS row_count, CAST(sum(<<truncated: ordered_quantity>>) AS BIGINT) AS quantity,
       CAST(sum(<<truncated: ordered_quantity>> * <<truncated: unit_price>>) AS BIGINT) AS revenue
FROM order_reports WHERE order_day IS NOT NULL
GROUP BY 1, 2
