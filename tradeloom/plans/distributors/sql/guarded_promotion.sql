WITH sheets AS (
    SELECT source_file, sheet_name, count(*) FILTER (edition = 'previous') AS production_rows,
           count(*) FILTER (edition = 'current') AS draft_rows,
           count(<<sale_day: sale_date>>) FILTER (edition = 'current') AS dated_rows
    FROM distributor_rows WHERE edition IN ('previous', 'current') GROUP BY 1, 2
), changed AS (
    SELECT DISTINCT source_file, sheet_name, true AS differs FROM <<edition_row_diff>>
)
SELECT sheets.*,
       CASE WHEN draft_rows = 0 THEN 'missing' WHEN draft_rows < 0.9 * production_rows THEN 'too_few_rows'
            WHEN dated_rows < 0.95 * draft_rows THEN 'too_few_dates' WHEN differs THEN 'promoted'
            ELSE 'unchanged' END AS verdict,
       if(verdict = 'promoted', draft_rows, production_rows) AS final_rows
FROM sheets LEFT JOIN changed USING (source_file, sheet_name)
