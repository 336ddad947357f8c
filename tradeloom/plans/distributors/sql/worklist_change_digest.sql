WITH items AS (
    SELECT DISTINCT source_file, sheet_name, edition, <<key: item_name>> AS name FROM distributor_rows
    WHERE edition IN ('previous', 'current')
), checked AS (
    SELECT *, name <> '' AND name NOT IN (SELECT coalesce(<<key: item_name>>, '') FROM product_master) AS is_missing
    FROM items
), marked AS (
    SELECT *, if(is_missing AND edition = 'previous', name, NULL) AS was_missing,
           if(is_missing AND edition = 'current', name, NULL) AS now_missing
    FROM checked
)
SELECT source_file, sheet_name, count(was_missing) AS previous_items, count(now_missing) AS current_items,
       coalesce(sha256(string_agg(was_missing, chr(10) ORDER BY name)), 'none') AS previous_digest,
       coalesce(sha256(string_agg(now_missing, chr(10) ORDER BY name)), 'none') AS current_digest,
       previous_digest <> current_digest AND current_items > 0 AS alert
FROM marked
GROUP BY 1, 2
