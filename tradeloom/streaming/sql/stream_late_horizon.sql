WITH lines AS (
    SELECT <<period_start: day>> AS period_start, <<period_end: day>> AS period_end,
           CAST(landed_at AS DATE) > period_end + 2 AS is_late, <<truncated: ordered_quantity>> AS units
    FROM (SELECT *, <<report_day: order_date>> AS day FROM order_reports) WHERE day IS NOT NULL
)
SELECT period_start, period_end, count(*) FILTER (NOT is_late) AS on_time_rows,
       CAST(sum(if(is_late, 0, units)) AS BIGINT) AS on_time_quantity, count(*) FILTER (is_late) AS late_rows,
       CAST(sum(if(is_late, units, 0)) AS BIGINT) AS late_quantity
FROM lines
GROUP BY 1, 2
