WITH counted AS (
    SELECT *, coalesce(sum(len(string_split(line_text, '"')) - 1) OVER (
        PARTITION BY account, file_name ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS quotes_before
    FROM export_lines WHERE feed = 'order_csv'
), grouped AS (
    SELECT *, max(line_id) FILTER (quotes_before % 2 = 0) OVER (PARTITION BY account, file_name ORDER BY line_id)
        AS start_id
    FROM counted
), records AS (
    SELECT account, file_name, start_id, count(*) AS lines, string_agg(line_text, ' ' ORDER BY line_id) AS record
    FROM grouped GROUP BY ALL
)
SELECT start_id AS line_id, account, file_name, CAST(lines AS INTEGER) AS line_count,
       CAST(len(cells) AS INTEGER) AS cell_count, cells[1] AS marketplace, cells[3] AS order_number,
       cells[5] AS item_name, cells[8] AS customer_name, cells[16] AS discount_value
FROM (SELECT *, <<csv_cells: record>> AS cells FROM records WHERE record <> '')
WINDOW file AS (PARTITION BY account, file_name ORDER BY start_id)
QUALIFY row_number() OVER file > 1 AND first(len(cells)) OVER file >= 16
