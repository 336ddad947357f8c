WITH books AS (SELECT * FROM stored_files WHERE dataset = 'order_books')
SELECT file_id, folder, file_name,
       CASE WHEN contains(file_name, '$') THEN 'lock'
            WHEN contains(file_name, '-') AND regexp_extract(file_name, '(?s)(.*)-', 1) || '.csv'
                IN (SELECT o.file_name FROM books o WHERE o.folder = b.folder) THEN 'conflict_copy'
            WHEN left(file_name, -4) || '.xlsx'
                NOT IN (SELECT o.file_name FROM books o WHERE o.folder = b.folder) THEN 'orphan'
            ELSE 'read' END AS verdict
FROM books b WHERE ends_with(file_name, '.csv')
