-- uses: call_rollup
SELECT
    sentiment_trend,
    last_negative_category,
    count(call_id) AS total_calls,
    (round(100 * sum(score) / count(score)) / 100)::DECIMAL(4, 2) AS avg_sentiment,
    count(*) FILTER (score = -1) AS negative_call_count,
    count(*) FILTER (score = 1) AS positive_call_count
FROM scored_calls LEFT JOIN call_rollup USING (customer_id)
GROUP BY ALL
