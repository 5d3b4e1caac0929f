-- uses: scored_calls
SELECT call_id, customer_id, call_date, transcript, overall_sentiment, call_category
FROM scored_calls WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY lateness DESC) = 1
