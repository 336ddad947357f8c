SELECT row_id, ordered_at, <<quarter: ordered_at + INTERVAL 7 HOUR>> AS local_quarter,
       upper(<<squeeze: COLUMNS('^(level|customer_|salesperson|order_|item_name)')>>), coalesce(COLUMNS('^qty_'), 0)
FROM erp_lines
