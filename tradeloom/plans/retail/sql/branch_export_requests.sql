WITH files AS (
    SELECT DISTINCT account,
           regexp_extract(file_name, '^by_branch_(.*)_(Value|Qty)_(.*)_sd_(.*)\.csv$', ['r', 'k', 's', 'e']) AS part
    FROM export_lines WHERE feed = 'branch'
), covered AS (
    SELECT account, part.r AS report, part.k AS kind, <<iso_date: part.s>> AS month_start,
           max(<<iso_date: part.e>>) AS covered_to
    FROM files GROUP BY 1, 2, 3, 4
), expected AS (
    SELECT *
    FROM (SELECT DISTINCT account FROM files),
         (VALUES ('Selling_Out'), ('Stok')) reports(report),
         (VALUES ('Value'), ('Qty')) kinds(kind),
         (VALUES (DATE '2026-08-01', DATE '2026-08-31'), (DATE '2026-09-01', DATE '2026-09-23'))
             months(month_start, request_end)
)
SELECT expected.*, covered_to
FROM expected LEFT JOIN covered USING (account, report, kind, month_start)
WHERE covered_to IS NULL OR covered_to < request_end
