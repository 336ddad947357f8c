WITH read AS (
    SELECT row_id, <<trim: sale_date>> AS text, CAST(<<iso_time: text>> AS DATE) AS iso_time, <<iso_date: text>> AS iso,
           <<day_first: text>> AS day_first, <<wordy_date: text>> AS wordy,
           CASE WHEN regexp_full_match(text, '\d{5}') THEN DATE '1899-12-30' + CAST(text AS INTEGER) END AS serial
    FROM distributor_rows
)
SELECT row_id, coalesce(iso_time, iso, day_first, wordy, serial) AS parsed_on,
       CASE parsed_on WHEN iso_time THEN 'iso_time' WHEN iso THEN 'iso' WHEN day_first THEN 'day_first'
                      WHEN wordy THEN 'wordy' WHEN serial THEN 'serial'
                      ELSE if(text <> '', 'unreadable', 'blank') END AS date_form
FROM read
