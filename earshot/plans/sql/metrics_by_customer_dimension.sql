-- uses: customer_insights
SELECT
    dimension,
    dimension_value,
    count(customer_id) AS total_customers,
    (round(100 * sum(total_spend) / count(total_spend)) / 100)::DECIMAL(20, 2)
        AS avg_total_spend,
    (round(100 * sum(total_transactions) / count(total_transactions)) / 100)::DECIMAL(20, 2)
        AS avg_transactions,
    sum(negative_call_count)::BIGINT AS total_negative_calls
FROM (SELECT *, customer_name AS customer_name_insight FROM customer_insights)
UNPIVOT INCLUDE NULLS (
    dimension_value FOR dimension IN (
        customer_name_insight, sentiment_trend, latest_call_category, latest_call_sentiment,
        last_negative_category
    )
)
GROUP BY ALL
