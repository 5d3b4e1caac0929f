-- uses: scored_calls
SELECT
    call_category,
    (row_number() OVER (ORDER BY avg_sentiment, call_category))::INT AS rank,
    total_calls,
    avg_sentiment
FROM (
    SELECT
        call_category,
        count(call_id) AS total_calls,
        (round(100 * sum(score) / count(score)) / 100)::DECIMAL(4, 2) AS avg_sentiment
    FROM scored_calls WHERE call_category IS NOT NULL GROUP BY ALL
)
