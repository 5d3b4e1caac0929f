-- uses: accepted_records
SELECT
    try_cast(fields[1] AS BIGINT) AS call_id,
    try_cast(fields[2] AS BIGINT) AS customer_id,
    try_cast(fields[3] AS DATE) AS call_date,
    fields[4] AS transcript
FROM accepted_records WHERE feed = 'call_transcripts'
