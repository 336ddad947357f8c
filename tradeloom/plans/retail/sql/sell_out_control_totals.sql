WITH lines AS (
    SELECT account, <<iso_day: date_text>> AS day,
           CASE WHEN line_id IN (SELECT line_id FROM <<store_sell_out_combine>>) THEN 'reported'
                WHEN day IS NULL THEN 'no_sale_date' WHEN branch IS NULL THEN 'no_branch'
                ELSE 'no_category' END AS outcome,
           <<loose_amount: value_text>> AS idr, <<loose_amount: qty_text>> AS qty
    FROM <<sell_out_file_read>>
    UNION ALL
    SELECT account, NULL, 'rejected_file', NULL, NULL FROM export_lines
    WHERE feed IN ('sell_out_pipe', 'sell_out_comma') AND line_text <> ''
    QUALIFY line_id NOT IN (SELECT line_id FROM <<sell_out_file_read>>)
        AND NOT if(feed = 'sell_out_pipe', split_part(line_text, '|', 1) = 'MONTH',
                   line_text ILIKE '%date%' AND line_id = min(line_id) OVER (PARTITION BY feed, account, file_name))
)
SELECT account, outcome, count(*) AS row_count, min(day) AS first_day, max(day) AS last_day,
       fsum(idr) AS value_idr, fsum(qty) AS value_qty
FROM lines
GROUP BY outcome, ROLLUP (account)
