WITH daily AS (
    SELECT account, [nullif(field, '') FOR field IN string_split(line_text, '|')] AS f FROM <<month_to_date_merge>>
), combined AS (
    SELECT 'daily' AS feed, account, <<iso_day: f[1]>> AS day, f[2] AS branch, <<key: f[4]>> AS brand,
           <<key: f[3]>> AS category, <<loose_amount: f[6]>> AS idr, <<loose_amount: f[7]>> AS qty
    FROM daily
    UNION ALL
    SELECT 'branch', account, sale_date, branch_name,
           CASE WHEN contains(upper(product), 'ZELVANI') THEN 'ZELVANI'
                WHEN contains(upper(product), 'QUORIN LAB') THEN 'QUORIN LAB' END,
           CASE WHEN regexp_matches(upper(product), 'B\.LOT|HBL') THEN 'BODY LOTION'
                WHEN contains(upper(product), 'B.SRM') THEN 'BODY SERUM'
                WHEN regexp_matches(upper(product), 'EDP|EXT|XDP') THEN 'WOMEN PARFUME & EDT'
                WHEN contains(upper(product), 'SUNSCR') THEN 'SUNSCREEN'
                WHEN contains(upper(product), 'FW') THEN 'FACIAL WASH SOAP'
                WHEN contains(upper(product), 'MOIST') THEN 'MOISTURIZER' END,
           value_idr, value_qty
    FROM <<branch_sell_out_summary>>
)
SELECT feed, account, <<month: day>> AS sales_month, brand, category, count(*) AS row_count,
       CAST(sum(CAST(idr AS DECIMAL(38, 12))) AS DOUBLE) AS value_idr,
       CAST(sum(CAST(qty AS DECIMAL(38, 12))) AS DOUBLE) AS value_qty, min(day) AS first_day, max(day) AS last_day
FROM combined WHERE day IS NOT NULL AND branch IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
