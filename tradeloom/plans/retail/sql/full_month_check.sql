WITH lines AS (
    SELECT account, file_name,
           CASE WHEN row_number() OVER (PARTITION BY account, file_name ORDER BY line_id) > 1
                THEN <<iso_date: line_text[:10]>> END AS day
    FROM export_lines WHERE feed = 'daily'
), files AS (
    SELECT account, file_name, list_distinct(list(day)) AS held,
           <<compact_date: regexp_extract(file_name, '^DAILY_SELLING_OUT_FULL_MONTH_(\d{6})_', 1) || '01'>> AS month,
           <<compact_date: regexp_extract(file_name, '^DAILY_SELLING_OUT_(\d{8})_', 1)>> AS window_end
    FROM lines GROUP BY account, file_name
), expected AS (
    SELECT *, CAST(generate_series(coalesce(month, window_end - 13), coalesce(last_day(month), window_end),
                                   INTERVAL 1 DAY) AS DATE[]) AS days
    FROM files WHERE coalesce(month, window_end) IS NOT NULL
), compared AS (
    SELECT *, [d FOR d IN days IF NOT list_contains(held, d)] AS missing,
           [d FOR d IN held IF NOT list_contains(days, d)] AS unexpected
    FROM expected
)
SELECT account, file_name, if(month IS NULL, 'window', 'month') AS kind, CAST(len(days) AS INTEGER) AS expected_days,
       CAST(len(missing) AS INTEGER) AS missing_days, CAST(len(unexpected) AS INTEGER) AS foreign_days,
       coalesce(array_to_string(missing[:5], ','), '') AS missing_examples,
       if(missing_days + foreign_days = 0, 'ok', if(kind = 'month', 'reject', 'warn')) AS verdict
FROM compared
