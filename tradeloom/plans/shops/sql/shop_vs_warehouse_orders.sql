WITH lines(side, shop, order_number, arrival, file_name, units) AS (
    SELECT 'shop', shop, order_number, exported_ts, file_name, <<thousands: ordered_qty>>
    FROM shop_orders WHERE NOT contains(file_name, '$')
    UNION ALL
    SELECT 'warehouse', substr(<<trim: marketplace>>, 5), order_number, landed_at, file_name,
           <<truncated: ordered_quantity>>
    FROM order_reports WHERE <<trim: marketplace>> IN ('MPL_KedaiMall', 'MPL_KedaiStar')
), newest AS (
    SELECT * FROM lines WHERE order_number <> 'order_number'
    QUALIFY file_name = first(file_name) OVER (
        PARTITION BY side, shop, order_number ORDER BY arrival DESC, file_name DESC)
)
SELECT shop, order_number, CAST(sum(units) FILTER (side = 'shop') AS BIGINT) AS shop_units,
       CAST(sum(units) FILTER (side = 'warehouse') AS BIGINT) AS warehouse_units,
       CASE WHEN warehouse_units IS NULL THEN 'shop_only' WHEN shop_units IS NULL THEN 'warehouse_only'
            WHEN shop_units = warehouse_units THEN 'match' ELSE 'diff' END AS verdict
FROM newest
GROUP BY shop, order_number
