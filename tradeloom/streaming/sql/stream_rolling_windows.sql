WITH lines AS (
    SELECT item_upc, <<report_day: order_date>> AS day, <<truncated: ordered_quantity>> AS units,
           unnest([3, 7, 14]) AS window_days
    FROM order_reports WHERE item_upc IS NOT NULL AND day IS NOT NULL
)
SELECT item_upc, window_days, day + CAST(ahead AS INTEGER) AS window_end, count(*) AS row_count,
       CAST(sum(units) AS BIGINT) AS quantity
FROM (SELECT *, unnest(range(window_days)) AS ahead FROM lines)
GROUP BY 1, 2, 3
