WITH records AS (
    SELECT account, file_name, line_id, <<csv_cells: line_text>> AS cells FROM export_lines
    WHERE feed = 'order_city' AND contains(lower(file_name), 'order_number') AND line_text <> ''
), headed AS (
    SELECT cells, first(cells) OVER file AS header FROM records
    WINDOW file AS (PARTITION BY account, file_name ORDER BY line_id) QUALIFY row_number() OVER file > 1
), picked AS (
    SELECT cells[list_position(names, 'order number')] AS order_number,
           cells[list_position(names, 'province')] AS province, cells[list_position(names, 'city')] AS city,
           cells[list_position(names, 'dispatch date')] AS dispatch_date
    FROM (SELECT cells, list_transform(header, lambda name: lower(<<trim: name>>)) AS names FROM headed)
), places AS (
    SELECT DISTINCT CASE WHEN COLUMNS(*) NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN COLUMNS(*) END
    FROM picked
), standards AS (
    SELECT <<trim: city>> AS spelling, standard_city, province AS standard_province FROM master_sheets
    WHERE sheet = 'city' QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY row_id) = 1
)
SELECT places.*, coalesce(standard_city, '-') AS standard_city, coalesce(standard_province, '-') AS standard_province
FROM places LEFT JOIN standards ON spelling IS NOT DISTINCT FROM <<trim: city>>
