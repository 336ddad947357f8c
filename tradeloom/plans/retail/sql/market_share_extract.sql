WITH lines AS (
    SELECT *, string_split(line_text, '|') AS f FROM export_lines WHERE feed IN ('share_named', 'share_banner')
), headers AS (
    SELECT feed, account, file_name, line_id AS header_id, len(f) AS width,
           regexp_extract(file_name, '_Actual_([A-Za-z]{3})-(\d{4})_(?:MTD_)?(.+?)_BRANCH', ['m', 'y', 'c']) AS part
    FROM lines WHERE feed = 'share_named' AND <<key: f[1]>> = 'NO'
    QUALIFY row_number() OVER (PARTITION BY account, file_name ORDER BY line_id) = 1
), bannered AS (
    SELECT *, regexp_extract(first(line_text) OVER file, '^month_id is (.*)', 1) AS day_text,
           nth_value(line_text, 2) OVER file AS second_line
    FROM lines WHERE feed = 'share_banner'
    WINDOW file AS (PARTITION BY account, file_name ORDER BY line_id) QUALIFY row_number() OVER file >= 4
), cells(line_id, account, share_month, category, brand, share, plu) AS (
    SELECT line_id, account, <<wordy_date: '01 ' || part.m || ' ' || part.y>>, part.c, f[2], f[8], f[4]
    FROM lines JOIN headers USING (feed, account, file_name) WHERE line_id > header_id AND width >= 8
    UNION ALL
    SELECT line_id, account, <<month: <<long_date: day_text>> >>,
           CASE WHEN starts_with(second_line, 'cat_nm is') THEN second_line[10:] END, f[1], f[4], f[3]
    FROM bannered
)
SELECT line_id, account, share_month, <<trim: category>> AS category, <<trim: brand>> AS brand,
       <<numeral: share>> AS market_share, <<numeral: plu>> AS plu
FROM cells WHERE share_month IS NOT NULL AND <<trim: brand>> <> ''
