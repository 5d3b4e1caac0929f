-- uses: merged_calls AS calls, merged_customers AS profiles, customer_insights
SELECT * FROM customer_insights
