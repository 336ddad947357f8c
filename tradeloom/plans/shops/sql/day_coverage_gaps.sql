WITH missing AS (
    SELECT shop, CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-09-24', INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT shop FROM shop_orders)
    EXCEPT
    SELECT shop, CAST(<<iso_minute: created_at>> AS DATE) FROM shop_orders WHERE NOT contains(file_name, '$')
), runs AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY shop ORDER BY day) AS INTEGER) AS run FROM missing
), gaps AS (
    SELECT shop, day, min(day) OVER gap AS gap_start, max(day) OVER gap AS gap_end FROM runs
    WINDOW gap AS (PARTITION BY shop, run)
)
SELECT shop, min(day) AS request_start, max(day) AS request_end, CAST(count(*) AS INTEGER) AS request_days,
       gap_start, gap_end
FROM gaps
GROUP BY shop, gap_start, gap_end, (day - gap_start) // 5
