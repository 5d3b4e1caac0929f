-- uses: scored_calls
SELECT
    region,
    loyalty_tier,
    count(call_id) AS total_calls,
    (round(100 * sum(score) / count(score)) / 100)::DECIMAL(4, 2) AS avg_sentiment,
    count(*) FILTER (score = -1) AS negative_call_count,
    count(*) FILTER (score = 1) AS positive_call_count
FROM scored_calls
WHERE call_date >= DATE '2025-01-01' AND transcript ILIKE '%refund%'
GROUP BY ALL
