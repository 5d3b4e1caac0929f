-- uses: scored_calls, transcript_product
SELECT
    product_name,
    (row_number() OVER (ORDER BY avg_sentiment, product_name))::INT AS rank,
    mentions,
    negative_call_count,
    avg_sentiment
FROM (
    SELECT
        product_name,
        count(*) AS mentions,
        count(*) FILTER (score = -1) AS negative_call_count,
        (round(100 * sum(score) / count(score)) / 100)::DECIMAL(4, 2) AS avg_sentiment
    FROM scored_calls JOIN transcript_product USING (transcript) GROUP BY ALL
)
