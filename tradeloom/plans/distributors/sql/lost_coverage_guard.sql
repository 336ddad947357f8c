WITH dated AS (
    SELECT source_file, sheet_name, edition, <<sale_day: sale_date>> AS day, strftime(day, '%Y-%m') AS month
    FROM distributor_rows WHERE edition IN ('previous', 'current')
), lost AS (
    SELECT source_file, sheet_name, count(*) AS months, array_to_string(list(month ORDER BY month)[:6], ',') AS listed
    FROM (SELECT source_file, sheet_name, month FROM dated WHERE edition = 'previous' AND month IS NOT NULL
          EXCEPT SELECT source_file, sheet_name, month FROM dated WHERE edition = 'current')
    GROUP BY 1, 2
)
SELECT source_file, sheet_name, count(*) FILTER (edition = 'current') AS current_rows,
       min(day) FILTER (edition = 'current') AS first_day, max(day) FILTER (edition = 'current') AS last_day,
       coalesce(min(months), 0) AS lost_months, coalesce(min(listed), '') AS lost_examples,
       lost_months = 0 AS may_publish
FROM dated LEFT JOIN lost USING (source_file, sheet_name)
GROUP BY 1, 2
