SELECT *, purchase_count < 10 AS too_few_purchases, call_count < 2 AS too_few_calls
FROM (
    SELECT DISTINCT
        customer_id,
        (SELECT count(*) FROM purchases WHERE customer_id = c.customer_id) AS purchase_count,
        (SELECT count(*) FROM call_transcripts WHERE customer_id = c.customer_id) AS call_count
    FROM customers AS c WHERE customer_id IS NOT NULL
)
WHERE purchase_count < 10 OR call_count < 2
