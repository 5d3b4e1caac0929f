SELECT call_transcripts.*, customer_name, region, loyalty_tier
FROM call_transcripts LEFT JOIN customers USING (customer_id)
