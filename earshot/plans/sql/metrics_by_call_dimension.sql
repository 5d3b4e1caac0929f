-- uses: scored_calls
SELECT
    dimension,
    dimension_value,
    count(call_id) AS total_calls,
    (round(100 * sum(score) / count(score)) / 100)::DECIMAL(4, 2) AS avg_sentiment,
    count(*) FILTER (score = -1) AS negative_call_count,
    count(*) FILTER (score = 1) AS positive_call_count
FROM (SELECT * REPLACE (call_date::VARCHAR AS call_date) FROM scored_calls)
UNPIVOT INCLUDE NULLS (
    dimension_value FOR dimension IN (
        call_category, overall_sentiment, call_date, customer_name, region, loyalty_tier
    )
)
GROUP BY ALL
