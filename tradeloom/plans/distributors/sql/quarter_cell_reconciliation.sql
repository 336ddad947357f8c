WITH typed AS (
    SELECT *, <<sale_day: sale_date>> AS day, <<units: total>> AS quantity,
           CASE WHEN day IS NULL THEN 'undated'
                WHEN day BETWEEN DATE '2026-04-01' AND DATE '2026-12-31' THEN <<quarter: day>>
                ELSE 'outside' END AS period_name
    FROM distributor_rows WHERE edition IN ('previous', 'current')
), sorted AS (
    SELECT period_name, edition, quantity,
           [source_file, distributor, CAST(day AS VARCHAR), customer_name, store_type, item_name, salesman,
            supervisor, city, CAST(quantity AS VARCHAR)] AS cells,
           row_number() OVER (
               PARTITION BY period_name, edition
               ORDER BY source_file, distributor NULLS FIRST, day, customer_name NULLS FIRST, store_type NULLS FIRST,
                        item_name NULLS FIRST, salesman NULLS FIRST, supervisor NULLS FIRST, city NULLS FIRST, quantity
           ) AS place
    FROM typed
), pairs AS (
    SELECT period_name, s.quantity AS source_units, p.quantity AS published_units,
           len([i FOR i IN range(1, 11) IF s.cells[i] IS DISTINCT FROM p.cells[i]]) AS unequal
    FROM (SELECT * FROM sorted WHERE edition = 'current') s
    FULL JOIN (SELECT * FROM sorted WHERE edition = 'previous') p USING (period_name, place)
)
SELECT period_name, count(source_units) AS source_rows, count(published_units) AS published_rows,
       CAST(coalesce(sum(source_units), 0) AS BIGINT) AS source_quantity,
       CAST(coalesce(sum(published_units), 0) AS BIGINT) AS published_quantity,
       CASE WHEN period_name IN ('outside', 'undated') THEN NULL WHEN source_rows <> published_rows THEN -1
            ELSE CAST(coalesce(sum(unequal), 0) AS BIGINT) END AS cell_diffs,
       cell_diffs = 0 AS reconciled
FROM (SELECT unnest(['2026Q2', '2026Q3', '2026Q4', 'outside', 'undated']) AS period_name)
LEFT JOIN pairs USING (period_name)
GROUP BY period_name
