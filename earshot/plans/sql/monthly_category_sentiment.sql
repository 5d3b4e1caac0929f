-- uses: scored_calls
WITH months AS (
    SELECT
        date_trunc('month', call_date)::DATE AS month_start,
        call_category,
        count(call_id) AS total_calls,
        (round(100 * sum(score) / count(score)) / 100)::DECIMAL(4, 2) AS avg_sentiment,
        count(*) FILTER (score = -1) AS negative_call_count,
        count(*) FILTER (score = 1) AS positive_call_count
    FROM scored_calls WHERE call_date IS NOT NULL GROUP BY ALL
)
SELECT months.*, (months.avg_sentiment - earlier.avg_sentiment)::DECIMAL(4, 2) AS sentiment_change
FROM months LEFT JOIN months AS earlier
    ON earlier.month_start + INTERVAL 1 MONTH = months.month_start
    AND earlier.call_category IS NOT DISTINCT FROM months.call_category
