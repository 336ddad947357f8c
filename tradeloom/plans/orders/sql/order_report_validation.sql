WITH classed AS (
    SELECT file_name, row_id, <<trim: marketplace>> AS value,
           CASE WHEN marketplace ILIKE '%int%' THEN 'internal'
                WHEN coalesce(value, '') = '' THEN 'blank'
                WHEN value IN ('MPL_KedaiMall', 'MPL_KedaiStar', 'MPL_KlipShop', 'MPL_Pasarix', 'MPL_Gayanu',
                               'END_Nexus', 'WEB_Manual', 'WEB_Official') THEN 'valid'
                ELSE 'invalid' END AS kind
    FROM order_reports
), bad AS (
    SELECT file_name, array_to_string(list(value ORDER BY row_id)[:10], '|') AS listed
    FROM (SELECT file_name, value, min(row_id) AS row_id FROM classed WHERE kind = 'invalid' GROUP BY ALL)
    GROUP BY file_name
)
SELECT file_name, count(*) AS row_count,
       count(*) FILTER (kind = 'internal') AS internal_rows, count(*) FILTER (kind = 'blank') AS blank_rows,
       count(*) FILTER (kind = 'valid') AS valid_rows, count(*) FILTER (kind = 'invalid') AS invalid_rows,
       coalesce(min(listed), '') AS bad_values, invalid_rows = 0 AS accepted
FROM classed LEFT JOIN bad USING (file_name)
GROUP BY file_name
