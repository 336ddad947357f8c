WITH shipped AS (
    SELECT <<month: coalesce(sent_on, created_on)>> AS sales_month, <<trim: typed.marketplace>> AS marketplace,
           typed.ordered_quantity AS units, standard_name, date_trunc('quarter', sales_month) AS quarter_start
    FROM <<order_report_ingest>> typed
    JOIN order_reports raw USING (row_id)
    JOIN <<order_report_naming>> names ON names.file_name = raw.file_name
    WHERE <<trim: typed.order_status>> IN ('DELIVERED', 'DISPATCHED') AND sales_month IS NOT NULL
), judged AS (
    SELECT *, NOT coalesce(
        standard_name[8:16] IN [strftime(quarter_start + to_months(step), '%y %m %b') FOR step IN [0, 1, 2]]
        OR contains(standard_name, strftime(quarter_start - INTERVAL 1 MONTH, '%y %m %b (3)')), false) AS is_missed
    FROM shipped
)
SELECT sales_month, marketplace, count(*) AS row_count, CAST(sum(units) AS BIGINT) AS quantity,
       count(*) FILTER (is_missed) AS missed_rows, CAST(sum(if(is_missed, units, 0)) AS BIGINT) AS missed_quantity
FROM judged
GROUP BY 1, 2
