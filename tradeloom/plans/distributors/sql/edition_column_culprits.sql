WITH cells AS (
    SELECT source_file, sheet_name, column_name,
           count(*) FILTER (edition = 'current') - count(*) FILTER (edition = 'previous') AS gain
    FROM distributor_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        distributor, sale_date, customer_name, store_type, item_name, salesman, supervisor, city, total))
    GROUP BY source_file, sheet_name, column_name, cell
)
SELECT source_file, sheet_name, column_name, CAST(sum(greatest(-gain, 0)) AS BIGINT) AS lost_cells,
       CAST(sum(greatest(gain, 0)) AS BIGINT) AS gained_cells, bool_or(gain <> 0) AS differs
FROM cells SEMI JOIN <<edition_row_diff>> USING (source_file, sheet_name)
GROUP BY 1, 2, 3
