WITH headers AS (
    SELECT account, file_name, list_transform(<<csv_cells: line_text>>, lambda name: <<trim: name>>) AS names
    FROM export_lines WHERE feed = 'order_city' AND line_text <> ''
    QUALIFY row_number() OVER (PARTITION BY account, file_name ORDER BY line_id) = 1
), lists AS (
    SELECT account, file_name,
           [n FOR n IN ['Order Number', 'Province', 'City'] IF NOT list_contains(keys, lower(n))] AS missing,
           [n FOR n IN names IF lower(n) NOT IN ('order number', 'province', 'city', 'dispatch date')] AS added,
           [regexp_replace(n, '\W', '_', 'g') FOR n IN names] AS safe
    FROM (SELECT *, [lower(n) FOR n IN names] AS keys FROM headers)
)
SELECT account, file_name, coalesce(array_to_string(missing, '|'), '') AS missing_columns,
       coalesce(array_to_string(added, '|'), '') AS added_columns, array_to_string(safe, '|') AS safe_names,
       CASE WHEN len(missing) > 0 THEN 'missing'
            WHEN list_unique([lower(n) FOR n IN safe]) < len(safe) THEN 'collision'
            WHEN len(added) > 0 THEN 'added' ELSE 'ok' END AS verdict
FROM lists
