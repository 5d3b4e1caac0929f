-- uses: labelled_calls
SELECT
    customer_id,
    count(*) AS total_calls,
    count(*) FILTER (score = -1) AS negative_call_count,
    (round(100 * sum(score) / count(score)) / 100)::DECIMAL(4, 2) AS avg_sentiment_score,
    max(call_date) AS latest_call_date,
    arg_min_null(overall_sentiment, age) AS latest_call_sentiment,
    CASE sign(arg_min_null(score, age) - avg_sentiment_score)
        WHEN 1 THEN 'TRENDING UP' WHEN -1 THEN 'TRENDING DOWN' ELSE 'STABLE'
    END AS sentiment_trend
FROM (
    SELECT *, rank() OVER (ORDER BY call_date DESC, call_id DESC, transcript DESC) AS age
    FROM labelled_calls
)
WHERE customer_id IS NOT NULL GROUP BY customer_id
