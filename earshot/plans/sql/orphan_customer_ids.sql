SELECT
    table_name, customer_id, count(*) AS orphan_rows, min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT 'call_transcripts' AS table_name, customer_id, call_date AS day FROM call_transcripts
    UNION ALL
    SELECT 'purchases', customer_id, purchase_date FROM purchases
) ANTI JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY ALL
