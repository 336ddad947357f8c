WITH typed AS (
    SELECT line_id, account, <<iso_day: date_text>> AS sale_date, <<key: branch>> AS branch,
           CASE WHEN feed = 'sell_out_pipe' THEN <<key: brand>>
                WHEN contains(upper(product), 'ZELVANI') THEN 'ZELVANI'
                WHEN contains(upper(product), 'QUORIN LAB') THEN 'QUORIN LAB' END AS brand,
           CASE WHEN feed = 'sell_out_pipe' THEN <<key: category>>
                WHEN regexp_matches(upper(product), 'B\.LOT|HBL') THEN 'BODY LOTION'
                WHEN contains(upper(product), 'B.SRM') THEN 'BODY SERUM'
                WHEN regexp_matches(upper(product), 'EDP|EXT|XDP') THEN 'WOMEN PARFUME & EDT'
                WHEN contains(upper(product), 'SUNSCR') THEN 'SUNSCREEN'
                WHEN contains(upper(product), 'FW') THEN 'FACIAL WASH SOAP'
                WHEN contains(upper(product), 'MOIST') THEN 'MOISTURIZER' END AS category,
           <<key: product>> AS product, <<loose_amount: value_text>> AS value_idr,
           <<loose_amount: qty_text>> AS value_qty
    FROM <<sell_out_file_read>>
)
SELECT * FROM typed WHERE sale_date IS NOT NULL AND branch IS NOT NULL AND category IS NOT NULL
