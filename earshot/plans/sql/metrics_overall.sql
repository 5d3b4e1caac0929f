-- uses: scored_calls, customer_insights
SELECT * FROM (
    SELECT
        count(call_id) AS total_calls,
        (round(100 * sum(score) / count(score)) / 100)::DECIMAL(4, 2) AS avg_sentiment,
        count(*) FILTER (score = -1) AS negative_call_count,
        count(*) FILTER (score = 1) AS positive_call_count
    FROM scored_calls
) POSITIONAL JOIN (
    SELECT
        count(customer_id) AS total_customers,
        (round(100 * sum(total_spend) / count(total_spend)) / 100)::DECIMAL(20, 2)
            AS avg_total_spend,
        (round(100 * sum(total_transactions) / count(total_transactions)) / 100)::DECIMAL(20, 2)
            AS avg_transactions,
        sum(negative_call_count)::BIGINT AS total_negative_calls
    FROM customer_insights
)
