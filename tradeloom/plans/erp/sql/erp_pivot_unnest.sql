WITH lines AS (
    SELECT account, file_name, line_id, string_split(line_text, '|') AS fields, <<trim: fields[1]>> AS label,
           length(regexp_extract(line_text, '^ *')) // 5 AS depth
    FROM export_lines WHERE feed = 'pivot'
    QUALIFY row_number() OVER (PARTITION BY account, file_name ORDER BY line_id) > 3
), outline AS (
    SELECT * FROM lines WHERE label NOT IN ('', 'Total') AND depth BETWEEN 1 AND 11
), effects AS (
    -- A line decides its own level and all deeper ones.
    SELECT *, unnest(range(depth, 12)) AS level FROM outline
), in_force AS (
    SELECT leaf.line_id, list(CASE WHEN e.depth = e.level THEN e.label END ORDER BY leaf.level) AS path
    FROM (SELECT *, unnest(range(1, 12)) AS level FROM outline WHERE depth = 11 AND contains(label, '[8')) leaf
    ASOF LEFT JOIN effects e
        ON e.account = leaf.account AND e.file_name = leaf.file_name AND e.level = leaf.level
       AND e.line_id <= leaf.line_id
    GROUP BY leaf.line_id
)
SELECT line_id, account, nullif(regexp_extract(file_name, '\d{4}Q[1-4]'), '') AS report_quarter,
       <<wordy_date: path[1]>> AS created_on, path[2] AS level1, path[3] AS level2, path[4] AS customer_state,
       path[5] AS customer_city, path[6] AS customer_name, path[7] AS customer_entity, path[8] AS salesperson,
       path[9] AS order_ref, path[10] AS order_status, path[11] AS item_name,
       <<numeral: fields[2]>> AS qty_ordered, <<numeral: fields[3]>> AS qty_to_deliver,
       <<numeral: fields[4]>> AS qty_delivered, <<numeral: fields[5]>> AS qty_to_invoice,
       <<numeral: fields[6]>> AS qty_invoiced
FROM outline JOIN in_force USING (line_id)
