-- uses: file_verdicts
SELECT file_name, feed, status, bad_records, loaded_rows FROM file_verdicts
