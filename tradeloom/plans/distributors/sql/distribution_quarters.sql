WITH sales AS (
    SELECT row_id, upper(<<one_line: replace(source_file, ' Sell Through.xlsx', '')>>) AS area,
           <<sale_day: sale_date>> AS day, <<units: total>> AS quantity,
           coalesce(upper(<<one_line: COLUMNS('distributor|customer|store|item|salesman|supervisor|city')>>), '')
    FROM distributor_rows WHERE edition = 'current' AND day BETWEEN DATE '2026-04-01' AND DATE '2026-12-31'
), products AS (
    SELECT <<key: item_name>> AS item_key, * EXCLUDE (row_id, item_name) FROM product_master
    QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY row_id) = 1
)
SELECT row_id, <<quarter: day>> AS sale_quarter, area, distributor, day AS sale_date, customer_name, store_type,
       item_name, salesman, supervisor, city, quantity,
       if(regexp_matches(area, '[678]\.'), 'EAST', 'WEST') AS region_name,
       if(contains(store_type, 'MT'), 'MT', 'GT') AS store_group, products.* EXCLUDE (item_key)
FROM sales LEFT JOIN products ON item_key = item_name
