SELECT
    product_name,
    purchases.product_category,
    if(products.product_category IS NULL, 'unknown_product', 'wrong_category') AS problem,
    products.product_category AS catalog_category,
    count(*) AS purchase_count,
    sum(amount)::DECIMAL(20, 2) AS total_amount
FROM purchases LEFT JOIN products USING (product_name)
WHERE product_name IS NOT NULL
    AND NOT coalesce(purchases.product_category = products.product_category, false)
GROUP BY ALL
