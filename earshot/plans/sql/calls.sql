-- The calls that the derived tables are built from.
SELECT call_id, customer_id, call_date, transcript FROM call_transcripts
