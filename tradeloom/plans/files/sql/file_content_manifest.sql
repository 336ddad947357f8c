SELECT folder, file_name, modified_at, octet_length(payload) AS byte_count, md5(payload) AS md5,
       sha256(payload) AS sha256,
       nullif(first(file_name) OVER (PARTITION BY folder, payload ORDER BY modified_at, file_name), file_name) AS copy_of
FROM stored_files WHERE dataset = 'inbox' AND payload IS NOT NULL
