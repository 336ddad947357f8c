-- The first run, when no list has been sent yet.
SELECT report_quarter, count(*) AS addresses, 'changed' AS alert
FROM <<unmatched_customers_worklist>>
GROUP BY report_quarter
