WITH context AS (
    SELECT
        customer_id,
        call_date,
        count(*) AS bought,
        sum(amount)::DECIMAL(20, 2) AS prior_spend,
        max(purchase_date) AS last_purchase_date,
        first(transaction_id ORDER BY purchase_date DESC, transaction_id DESC NULLS LAST)
            AS last_transaction_id
    FROM (SELECT DISTINCT customer_id, call_date FROM call_transcripts)
    JOIN purchases USING (customer_id)
    WHERE purchase_date <= call_date GROUP BY ALL
)
SELECT
    call_id, customer_id, call_date,
    coalesce(bought, 0) AS prior_purchases,
    prior_spend, last_purchase_date, last_transaction_id
FROM call_transcripts LEFT JOIN context USING (customer_id, call_date)
