WITH lines AS (
    SELECT *, if(feed = 'sell_out_pipe', string_split(line_text, '|'), <<csv_cells: line_text>>) AS fields
    FROM export_lines WHERE feed IN ('sell_out_pipe', 'sell_out_comma') AND line_text <> ''
), headed AS (
    SELECT line_id, feed, account, file_name, [nullif(field, '') FOR field IN fields] AS f,
           first([upper(field) FOR field IN fields]) OVER file AS top, row_number() OVER file AS place,
           first(line_text ILIKE '%date%') OVER file AS has_header
    FROM lines WINDOW file AS (PARTITION BY feed, account, file_name ORDER BY line_id)
)
SELECT line_id, feed, account, file_name, f[1] AS date_text, f[2] AS branch, f[3] AS category, f[4] AS brand,
       f[5] AS product, f[6] AS value_text, f[7] AS qty_text
FROM headed WHERE feed = 'sell_out_pipe' AND len(top) >= 7 AND f[1] IS DISTINCT FROM 'MONTH'
UNION ALL
SELECT line_id, feed, account, file_name, f[1], f[2], NULL, NULL, f[3], f[4], f[5]
FROM headed WHERE feed = 'sell_out_comma' AND NOT has_header AND len(top) >= 5
UNION ALL
SELECT line_id, feed, account, file_name, f[list_position(top, 'DATE')], f[list_position(top, 'BRANCH')], NULL, NULL,
       f[list_position(top, 'PRODUCT')], f[list_position(top, 'VALUE IDR')], f[list_position(top, 'VALUE QTY')]
FROM headed
WHERE feed = 'sell_out_comma' AND has_header AND place > 1
  AND list_has_all(top, ['DATE', 'BRANCH', 'PRODUCT', 'VALUE IDR', 'VALUE QTY'])
