-- uses: bad_records
-- The data records of the files that have no bad record.
SELECT feed, fields FROM staged_records ANTI JOIN bad_records USING (file_name) WHERE record_no > 0
