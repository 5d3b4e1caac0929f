-- uses: scored_calls
SELECT
    customer_id,
    min(customer_name) AS customer_name,
    min(region) AS region,
    min(loyalty_tier) AS loyalty_tier,
    count(*) AS total_calls,
    (round(100 * sum(score) / count(score)) / 100)::DECIMAL(4, 2) AS avg_sentiment_score,
    arg_max_null(overall_sentiment, lateness) AS latest_call_sentiment,
    arg_max_null(call_date, lateness) AS latest_call_date,
    arg_max_null(call_category, lateness) AS latest_call_category,
    CASE sign(arg_max_null(score, lateness) - avg_sentiment_score)
        WHEN 1 THEN 'TRENDING UP' WHEN -1 THEN 'TRENDING DOWN' ELSE 'STABLE'
    END AS sentiment_trend,
    count(*) FILTER (score = -1) AS negative_call_count,
    arg_max_null(call_date, lateness) FILTER (score = -1) AS last_negative_date,
    arg_max_null(call_category, lateness) FILTER (score = -1) AS last_negative_category,
    arg_max_null(transcript, lateness) FILTER (score = -1) AS last_negative_transcript
FROM scored_calls WHERE customer_id IS NOT NULL GROUP BY customer_id
