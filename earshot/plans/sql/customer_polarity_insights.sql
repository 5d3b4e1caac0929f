-- uses: scored_calls, transcript_product, spend_metrics
SELECT * FROM (
    SELECT
        customer_id,
        count(*) AS total_calls,
        (round(100 * sum(polarity) / count(polarity)) / 100)::DECIMAL(4, 2) AS avg_polarity,
        arg_max_null(polarity, lateness) AS latest_polarity,
        CASE sign(latest_polarity - avg_polarity)
            WHEN 1 THEN 'TRENDING UP' WHEN -1 THEN 'TRENDING DOWN' ELSE 'STABLE'
        END AS sentiment_trend,
        arg_max_null(call_date, lateness) FILTER (polarity < 0) AS last_negative_date,
        arg_max_null(call_category, lateness) FILTER (polarity < 0) AS last_negative_category,
        arg_max_null(product_name, lateness) FILTER (polarity < 0) AS last_negative_product
    FROM (SELECT *, sentiment_polarity AS polarity FROM scored_calls)
    LEFT JOIN transcript_product USING (transcript)
    WHERE customer_id IS NOT NULL GROUP BY customer_id
) LEFT JOIN spend_metrics USING (customer_id)
