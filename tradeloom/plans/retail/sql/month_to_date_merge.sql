WITH data AS (
    SELECT line_id, account, <<iso_date: line_text[:10]>> AS sale_date, file_name, line_text, kind, verdict
    FROM export_lines JOIN <<full_month_check>> USING (account, file_name) WHERE feed = 'daily'
    QUALIFY row_number() OVER (PARTITION BY account, file_name ORDER BY line_id) > 1 AND sale_date IS NOT NULL
), closed AS (
    SELECT * FROM data WHERE kind = 'month' AND verdict = 'ok'
    QUALIFY file_name = min(file_name) OVER (PARTITION BY account, <<month: sale_date>>)
)
SELECT line_id, account, sale_date, file_name, true AS closed, line_text FROM closed
UNION ALL
SELECT line_id, account, sale_date, file_name, false, line_text
FROM data ANTI JOIN closed ON closed.account = data.account AND <<month: closed.sale_date>> = <<month: data.sale_date>>
WHERE kind = 'window'
QUALIFY file_name = max(file_name) OVER (PARTITION BY account, sale_date)
