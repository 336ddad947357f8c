WITH attachments AS (
    SELECT mail_id, received_at, sender, subject, unnest(attachments, recursive := true),
           generate_subscripts(attachments, 1) AS place
    FROM (SELECT DISTINCT * FROM report_mails)
), named AS (
    SELECT *, regexp_replace(regexp_extract(coalesce(file_name, ''), '[^/\\]*$'), '[<>:"|?*]', '_', 'g') AS legal
    FROM attachments WHERE payload IS NOT NULL
)
SELECT sha256(payload) AS sha256, mail_id, CAST(place AS INTEGER) AS attachment_no,
       coalesce(nullif(left(rtrim(<<trim: regexp_replace(legal, '[\x00-\x1f]', '', 'g')>>, '.'), 180), ''), 'download')
           AS safe_name,
       CASE WHEN (sender ILIKE '%portal@%' OR sender ILIKE '%reports@%') AND subject ILIKE '%stock%' THEN 'stock'
            WHEN subject ILIKE 'sell out%' AND safe_name ILIKE '%.csv' THEN 'sell_out'
            WHEN sender ILIKE '%finance@%' THEN 'finance' ELSE 'Unsorted' END AS dest_folder,
       count(*) OVER (PARTITION BY payload) AS copies
FROM named
QUALIFY row_number() OVER (PARTITION BY payload ORDER BY received_at, mail_id, place) = 1
