SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'call_transcripts', count(*) FROM call_transcripts
