-- uses: enriched_calls, customer_insights
SELECT enriched_calls.*, sentiment_trend, last_negative_category, total_spend
FROM enriched_calls LEFT JOIN customer_insights USING (customer_id)
