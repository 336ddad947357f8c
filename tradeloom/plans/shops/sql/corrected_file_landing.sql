WITH fetches AS (
    SELECT shop, file_name, fetched_at, count(*) AS row_count,
           to_json(list([order_number, order_status, sku, product_name, city, province, buyer_note, quantity,
                         returned_quantity, unit_price, discount_value, created_time, shipped_time, delivered_time,
                         cancelled_time] ORDER BY row_id)) AS content
    FROM video_orders GROUP BY ALL
), judged AS (
    SELECT *, lag(row_count) OVER file AS rows_before,
           CASE WHEN lag(content) OVER file IS NULL THEN 'new' WHEN lag(content) OVER file = content THEN 'unchanged'
                ELSE 'replaced' END AS action
    FROM fetches WINDOW file AS (PARTITION BY shop, file_name ORDER BY fetched_at)
)
SELECT shop, file_name, fetched_at, action, row_count, if(action = 'replaced', rows_before, 0) AS rows_replaced,
       if(fetched_at = max(fetched_at) FILTER (action <> 'unchanged') OVER (PARTITION BY shop, file_name), row_count, 0)
           AS rows_stored
FROM judged
