SELECT b.file_id, b.folder, b.file_name, left(b.file_name, -5) || '.csv' AS output_name,
       o.modified_at AS output_modified_at,
       CASE WHEN o.file_id IS NULL THEN 'create' WHEN b.modified_at > o.modified_at THEN 'update' ELSE 'skip' END
           AS verdict
FROM stored_files b LEFT JOIN stored_files o
    ON o.dataset = b.dataset AND o.folder = b.folder AND o.file_name = left(b.file_name, -5) || '.csv'
WHERE b.dataset = 'order_books' AND ends_with(b.file_name, '.xlsx') AND NOT contains(b.file_name, '$')
