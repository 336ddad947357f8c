WITH objects AS MATERIALIZED (
    SELECT line_id, account, line_text FROM export_lines
    WHERE feed = 'erp_api' AND CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' END
), members AS (
    SELECT line_id, account, line_text, [
        CASE WHEN json_type(m) = 'ARRAY' THEN json_extract_string(m, 1)
             WHEN CAST(m AS VARCHAR) <> 'false' THEN json_extract_string(m, '$') END
        FOR m IN json_extract(line_text, ['name', 'date_order', 'partner_id', 'payment_term_id', 'state'])
    ] AS texts
    FROM objects
)
SELECT line_id, account, texts[1] AS order_ref, <<iso_time: texts[2]>> AS ordered_utc,
       CAST(ordered_utc + INTERVAL 7 HOUR AS DATE) AS local_day, <<quarter: local_day>> AS local_quarter,
       texts[3] AS customer_name, texts[4] AS payment_terms,
       CASE WHEN json_type(line_text, 'amount_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(line_text, 'amount_total') AS DOUBLE) END AS total,
       CASE texts[5] WHEN 'draft' THEN 'Quotation' WHEN 'sent' THEN 'Quotation Sent' WHEN 'sale' THEN 'Sales Order'
                     WHEN 'done' THEN 'Sales Done' WHEN 'cancel' THEN 'Cancelled' ELSE texts[5] END AS order_status
FROM members
