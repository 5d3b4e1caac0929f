-- uses: scored_calls
WITH dated AS (
    SELECT *, date_trunc('month', call_date)::DATE AS month FROM scored_calls
)
SELECT
    customer_id,
    month_start,
    count(*) FILTER (month = month_start) AS calls_in_month,
    count(*) AS total_calls,
    count(*) FILTER (score = -1) AS negative_call_count,
    (round(100 * sum(score) / count(score)) / 100)::DECIMAL(4, 2) AS avg_sentiment_score,
    arg_max_null(overall_sentiment, lateness) AS latest_call_sentiment,
    CASE sign(arg_max_null(score, lateness) - avg_sentiment_score)
        WHEN 1 THEN 'TRENDING UP' WHEN -1 THEN 'TRENDING DOWN' ELSE 'STABLE'
    END AS sentiment_trend
FROM (SELECT DISTINCT customer_id, month AS month_start FROM dated) JOIN dated USING (customer_id)
WHERE month <= month_start
GROUP BY customer_id, month_start
