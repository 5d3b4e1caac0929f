-- uses: customer_insights
SELECT
    customer_id, customer_name, region, loyalty_tier, avg_sentiment_score, negative_call_count,
    last_negative_date, last_negative_category, total_spend,
    row_number() OVER (PARTITION BY region ORDER BY total_spend DESC NULLS LAST, customer_id)
        AS spend_rank
FROM customer_insights WHERE sentiment_trend = 'TRENDING DOWN' AND negative_call_count >= 1
