-- uses: calls_before_and_after AS calls, labelled_calls, merged_customers
SELECT
    call_id, customer_id, call_date, transcript,
    customer_name, region, loyalty_tier,
    overall_sentiment, call_category,
    if(sum(build) > 0, 'new', 'old') AS side,
    abs(sum(build))::BIGINT AS copies
FROM labelled_calls
LEFT JOIN (SELECT *, -1 AS build FROM customers UNION ALL SELECT *, 1 FROM merged_customers)
    USING (customer_id, build)
GROUP BY ALL HAVING sum(build) <> 0
