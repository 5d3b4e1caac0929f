SELECT
    call_id, customer_id, call_date,
    nullif(regexp_replace(transcript, '\r\n?', chr(10), 'g'), '') AS transcript
FROM call_transcripts
