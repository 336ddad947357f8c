WITH lines AS (
    SELECT *, ordered_at + INTERVAL 7 HOUR AS local_time, [
        coalesce(label, 'None') FOR label IN [
            strftime(ordered_at + INTERVAL 7 HOUR, '%d %b %Y'), level1, level2, customer_state, customer_city,
            customer_name, customer_entity, salesperson, order_ref, order_status, item_name]
    ] AS labels, unnest(range(12)) AS depth
    FROM erp_lines
    WHERE ordered_at IS NOT NULL AND <<trim: order_status>> IN ('Sales Done', 'Sales Order')
      AND level1 ILIKE '%offline%' AND coalesce(customer_name, '') NOT ILIKE '%arvelu%'
), totals AS (
    SELECT <<quarter: local_time>> AS local_quarter, coalesce(team, 'None') AS team, depth, labels[:depth] AS path,
           coalesce(sum(COLUMNS('^qty_')), 0)
    FROM lines GROUP BY 1, 2, 3, 4
)
SELECT local_quarter, team, CAST(depth AS INTEGER) AS depth, path[1] AS order_day, path[2] AS level1,
       path[3] AS level2, path[4] AS customer_state, path[5] AS customer_city, path[6] AS customer_name,
       path[7] AS customer_entity, path[8] AS salesperson, path[9] AS order_ref, path[10] AS order_status,
       path[11] AS item_name, COLUMNS('^qty_')
FROM totals
