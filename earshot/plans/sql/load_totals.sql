-- uses: file_verdicts
SELECT
    table_name,
    count(file_name) AS files,
    count(*) FILTER (status = 'rejected') AS rejected_files,
    coalesce(sum(staged_records), 0)::BIGINT AS staged_records,
    coalesce(sum(loaded_rows), 0)::BIGINT AS loaded_rows
FROM (VALUES ('customers'), ('purchases'), ('call_transcripts')) AS feeds (table_name)
LEFT JOIN file_verdicts ON feed = table_name
GROUP BY table_name
