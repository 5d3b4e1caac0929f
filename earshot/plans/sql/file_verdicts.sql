-- uses: bad_records
SELECT
    file_name,
    feed,
    coalesce(staged, 0) AS staged_records,
    coalesce(bad, 0) AS bad_records,
    if(bad > 0, 'rejected', 'loaded') AS status,
    if(bad > 0, 0, coalesce(staged, 0)) AS loaded_rows
FROM staged_files
LEFT JOIN (SELECT file_name, max(record_no) AS staged FROM staged_records GROUP BY ALL)
    USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS bad FROM bad_records GROUP BY ALL) USING (file_name)
