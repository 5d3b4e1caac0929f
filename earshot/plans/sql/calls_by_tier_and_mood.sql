-- uses: scored_calls
SELECT call_id, customer_id, score, struct_pack(loyalty_tier, overall_sentiment) AS cell
FROM scored_calls
