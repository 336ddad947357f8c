WITH products AS (
    SELECT <<key: item_name>> AS item_key, brand FROM product_master
    QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY row_id) = 1
), uploaded AS (
    SELECT source_file, <<sale_day: sale_date>> AS day, brand
    FROM distributor_rows LEFT JOIN products ON item_key = <<key: item_name>> WHERE edition = 'current'
), findings(source_file, check_name, hit_rows, base_rows, min_percent) AS (
    SELECT source_file, 'date_fill', count(day), count(*), 95 FROM uploaded GROUP BY 1
    UNION ALL
    SELECT source_file, 'date_bounds', count(*) FILTER (day BETWEEN DATE '2026-01-01' AND DATE '2026-09-23'),
           count(day), 100
    FROM uploaded GROUP BY 1
    UNION ALL
    SELECT source_file, 'brand_match', count(brand), count(*), 80 FROM uploaded GROUP BY 1
    UNION ALL
    SELECT source_file, 'volume', count(*) FILTER (edition = 'current'), count(*) FILTER (edition = 'previous'), 90
    FROM distributor_rows GROUP BY 1 HAVING bool_or(edition = 'current')
)
SELECT *, hit_rows / nullif(base_rows, 0) AS hit_share, 100 * hit_rows >= min_percent * base_rows AS passed
FROM findings
