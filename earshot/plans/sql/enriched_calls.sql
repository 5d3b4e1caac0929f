-- uses: scored_calls
SELECT
    call_id, customer_id, call_date, transcript,
    customer_name, region, loyalty_tier,
    overall_sentiment, call_category
FROM scored_calls
