-- uses: scored_calls
SELECT
    customer_id,
    (row_number() OVER (ORDER BY positive_call_count DESC, avg_sentiment DESC, customer_id))::INT
        AS rank,
    customer_name,
    positive_call_count,
    avg_sentiment
FROM (
    SELECT
        customer_id,
        min(customer_name) AS customer_name,
        count(*) FILTER (score = 1) AS positive_call_count,
        (round(100 * sum(score) / count(score)) / 100)::DECIMAL(4, 2) AS avg_sentiment
    FROM scored_calls WHERE customer_id IS NOT NULL GROUP BY ALL
)
WHERE positive_call_count > 0
QUALIFY rank <= 10
