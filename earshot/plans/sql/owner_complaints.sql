-- uses: labelled_calls, transcript_product
SELECT product_name, count(*) AS complaints, count(*) FILTER (owns) AS owner_complaints
FROM (
    SELECT
        product_name,
        EXISTS (
            SELECT 1 FROM purchases AS p
            WHERE p.customer_id = c.customer_id
                AND p.product_name = named.product_name
                AND p.purchase_date <= c.call_date
        ) AS owns
    FROM labelled_calls AS c JOIN transcript_product AS named USING (transcript)
    WHERE score = -1
)
GROUP BY ALL
