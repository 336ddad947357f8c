SELECT <<period_start: day>> AS period_start, coalesce(team, 'None') AS team, <<period_end: day>> AS period_end,
       CAST(least((day(day) + 9) // 10, 3) AS INTEGER) AS period_no, count(*) AS row_count,
       sum(coalesce(qty_ordered, 0)) AS qty_ordered, sum(coalesce(qty_delivered, 0)) AS qty_delivered
FROM (SELECT *, CAST(ordered_at + INTERVAL 7 HOUR AS DATE) AS day FROM erp_lines WHERE ordered_at IS NOT NULL)
GROUP BY 1, 2, 3, 4
