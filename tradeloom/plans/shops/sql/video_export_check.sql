WITH lines AS (
    SELECT *, <<report_day: <<trim: created_time>> >> AS day,
           CASE WHEN file_name LIKE '%.csv' THEN <<iso_date: file_name[:-5]>> END AS order_day
    FROM video_orders
)
SELECT shop, file_name, order_day, fetched_at, count(*) AS row_count,
       count(*) FILTER (day = order_day) AS own_day_rows, count(*) FILTER (day <> order_day) AS other_day_rows,
       max(count(*)) OVER file AS most_rows,
       CASE WHEN order_day IS NULL THEN 'unnamed' WHEN other_day_rows > own_day_rows THEN 'wrong_day'
            WHEN row_count < most_rows THEN 'shrunk' ELSE 'ok' END AS verdict
FROM lines GROUP BY shop, file_name, order_day, fetched_at
WINDOW file AS (PARTITION BY shop, file_name)
QUALIFY fetched_at = max(fetched_at) OVER file
