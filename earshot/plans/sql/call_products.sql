-- uses: transcript_product
SELECT call_id, product_name, product_category
FROM calls LEFT JOIN transcript_product USING (transcript)
