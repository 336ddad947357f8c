SELECT source_file, coalesce(strftime(<<sale_day: sale_date>>, '%Y-%m'), 'undated') AS sale_month,
       count(*) FILTER (edition = 'current') AS draft_rows, count(*) FILTER (edition = 'previous') AS production_rows,
       CAST(sum(if(edition = 'current', <<units: total>>, 0)) AS BIGINT) AS draft_quantity,
       CAST(sum(if(edition = 'previous', <<units: total>>, 0)) AS BIGINT) AS production_quantity,
       if(draft_rows = production_rows AND draft_quantity = production_quantity, 'MATCH', 'DIFF') AS verdict
FROM distributor_rows WHERE edition IN ('previous', 'current')
GROUP BY 1, 2
