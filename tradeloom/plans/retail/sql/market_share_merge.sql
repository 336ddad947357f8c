-- Shares are counted in whole units of 1e-14, so that halves are found exactly.
WITH scaled AS (
    SELECT *, CAST(CAST(CAST(market_share AS VARCHAR) AS DECIMAL(25, 12)) * 1000000000000 AS HUGEINT) AS trillionths
    FROM <<market_share_extract>>
), fractions AS (
    SELECT *, trillionths * if(
        category IS NOT NULL AND sum(trillionths) OVER (PARTITION BY account, share_month, category) > 5000000000000,
        1, 100) AS fine
    FROM scaled
), fresh AS (
    SELECT line_id, account, share_month,
           if(upper(category) = 'WOMEN PARFUME EDT & EXTRAIT', 'WOMEN PARFUME & EDT', upper(category)) AS category,
           upper(brand) AS brand,
           sign(fine) * ((abs(fine) + 49999999 + abs(fine) // 100000000 % 2) // 100000000) / 1e6 AS market_share, plu
    FROM fractions
), history AS (
    SELECT line_id, account, <<iso_date: f[1]>> AS share_month, nullif(f[2], ''), nullif(f[3], ''),
           <<numeral: f[4]>>, <<numeral: f[5]>>
    FROM (SELECT *, string_split(line_text, '|') AS f FROM export_lines WHERE feed = 'share_history')
    QUALIFY row_number() OVER (PARTITION BY account, file_name ORDER BY line_id) > 1 AND line_text <> ''
)
SELECT *, 'fresh' AS origin FROM fresh
UNION ALL
SELECT history.*, 'history' FROM history
ANTI JOIN fresh ON fresh.account = history.account AND fresh.share_month = <<month: history.share_month>>
