WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2026-01-01', DATE '2026-09-23', INTERVAL 1 DAY) t(d)
), periods(period_kind, period_start, full_end) AS (
    SELECT 'ten_day', <<period_start: day>>, <<period_end: day>> FROM days
    UNION SELECT 'quarter', day, last_day(day + 70) FROM days WHERE day = date_trunc('quarter', day)
    UNION SELECT 'month_to_date', DATE '2026-09-01', DATE '2026-09-30'
    UNION SELECT 'previous_month', DATE '2026-08-01', DATE '2026-08-31'
    UNION SELECT 'trailing', DATE '2026-09-23' - 44, DATE '2026-09-23'
), orders AS (
    SELECT <<report_day: order_date>> AS day, <<truncated: ordered_quantity>> AS units FROM order_reports
    WHERE day <= DATE '2026-09-23'
)
SELECT period_kind, period_start, least(full_end, DATE '2026-09-23') AS period_end,
       full_end > DATE '2026-09-23' AS is_partial, count(day) AS row_count,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS quantity
FROM periods LEFT JOIN orders ON day BETWEEN period_start AND full_end
GROUP BY period_kind, period_start, full_end
