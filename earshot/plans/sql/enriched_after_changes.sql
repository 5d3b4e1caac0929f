-- uses: merged_calls AS calls, merged_customers AS profiles, enriched_calls
SELECT * FROM enriched_calls
