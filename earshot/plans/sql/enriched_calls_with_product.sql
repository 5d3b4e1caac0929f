-- uses: scored_calls, transcript_product
SELECT
    call_id, customer_id, call_date, transcript,
    customer_name, region, loyalty_tier,
    sentiment_polarity, call_category, product_name
FROM scored_calls LEFT JOIN transcript_product USING (transcript)
