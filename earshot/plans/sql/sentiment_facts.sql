-- uses: call_rollup
SELECT
    call_id, customer_id, call_date,
    score::DECIMAL(2, 1) AS sentiment_score,
    avg_sentiment_score AS avg_sentiment_fact
FROM scored_calls LEFT JOIN call_rollup USING (customer_id)
