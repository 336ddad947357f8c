SELECT * EXCLUDE (row_id, edition), count(*) FILTER (edition = 'previous') AS previous_rows,
       count(*) FILTER (edition = 'current') AS current_rows
FROM distributor_rows
GROUP BY ALL HAVING previous_rows <> current_rows
