WITH items AS (
    SELECT item_name, count(*) AS row_count, CAST(sum(quantity) AS BIGINT) AS quantity,
           array_to_string(list(DISTINCT area ORDER BY area)[:3], ', ') AS areas, max(sale_date) AS last_day
    FROM <<distribution_quarters>> WHERE brand IS NULL GROUP BY item_name
), master_items AS (
    SELECT row_id, <<key: item_name>> AS item_key, product_name FROM product_master
    QUALIFY row_number() OVER (PARTITION BY item_key ORDER BY row_id) = 1
), lookalikes AS (
    SELECT *, <<bare: item_key>> AS bare_name FROM master_items
    QUALIFY row_number() OVER (PARTITION BY bare_name ORDER BY row_id DESC) = 1
)
SELECT items.*, coalesce(item_key, '') AS looks_like, coalesce(<<trim: product_name>>, '') AS product_name,
       row_number() OVER (ORDER BY quantity DESC, item_name) AS work_rank
FROM items LEFT JOIN lookalikes ON bare_name = <<bare: item_name>>
