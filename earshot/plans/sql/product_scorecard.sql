-- uses: labelled_calls, transcript_product
WITH mentioned AS (
    SELECT product_name, score, call_category
    FROM labelled_calls JOIN transcript_product USING (transcript)
), sold AS (
    SELECT product_name, count(*) AS bought, sum(amount) AS revenue FROM purchases GROUP BY ALL
), talk AS (
    SELECT product_name, count(*) AS named, count(*) FILTER (score = -1) AS blamed
    FROM mentioned GROUP BY ALL
), topics AS (
    SELECT product_name, call_category FROM mentioned
    WHERE score = -1 AND call_category IS NOT NULL
    GROUP BY product_name, call_category
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY count(*) DESC, call_category) = 1
)
SELECT
    product_name,
    product_category,
    coalesce(bought, 0) AS purchase_count,
    revenue::DECIMAL(20, 2) AS revenue,
    coalesce(named, 0) AS mentions,
    coalesce(blamed, 0) AS complaints,
    (round(100000 * complaints / bought) / 100)::DECIMAL(20, 2) AS complaints_per_1000,
    call_category AS top_complaint_category
FROM products
LEFT JOIN sold USING (product_name)
LEFT JOIN talk USING (product_name)
LEFT JOIN topics USING (product_name)
