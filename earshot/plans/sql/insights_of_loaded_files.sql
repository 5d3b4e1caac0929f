-- uses: loaded_calls AS calls, loaded_customers AS profiles, loaded_purchases AS sales, customer_insights
SELECT * FROM customer_insights
