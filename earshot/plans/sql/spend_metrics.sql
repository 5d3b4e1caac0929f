-- uses: sales
SELECT
    customer_id,
    count(*) AS total_transactions,
    sum(amount)::DECIMAL(20, 2) AS total_spend,
    (round(100 * sum(amount) / count(amount)) / 100)::DECIMAL(10, 2) AS avg_spend_per_txn,
    max(purchase_date) AS last_purchase_date
FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
