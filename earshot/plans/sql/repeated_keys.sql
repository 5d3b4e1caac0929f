-- uses: enriched_calls
SELECT * FROM (
    SELECT 'customers', customer_id, count(*), count(DISTINCT t) FROM customers AS t GROUP BY ALL
    UNION ALL
    SELECT 'purchases', transaction_id, count(*), count(DISTINCT t) FROM purchases AS t GROUP BY ALL
    UNION ALL
    SELECT 'call_transcripts', call_id, count(*), count(DISTINCT t)
    FROM call_transcripts AS t GROUP BY ALL
    UNION ALL
    SELECT 'enriched_calls', call_id, count(*), count(DISTINCT t)
    FROM enriched_calls AS t GROUP BY ALL
) AS counted (table_name, key_value, row_count, distinct_rows)
WHERE key_value IS NOT NULL AND row_count > 1
