-- uses: call_rollup
WITH around AS (
    SELECT customer_id, last_negative_category, amount, purchase_date - last_negative_date AS days
    FROM call_rollup LEFT JOIN purchases USING (customer_id)
    WHERE last_negative_date <= (SELECT max(purchase_date) - 90 FROM purchases)
), per_customer AS (
    SELECT
        customer_id,
        last_negative_category,
        count(*) FILTER (days BETWEEN -90 AND -1) AS bought_before,
        count(*) FILTER (days BETWEEN 1 AND 90) AS bought_after,
        sum(if(days BETWEEN -90 AND -1, coalesce(amount, 0), 0)) AS paid_before,
        sum(if(days BETWEEN 1 AND 90, coalesce(amount, 0), 0)) AS paid_after
    FROM around GROUP BY ALL
)
SELECT
    last_negative_category,
    count(*) AS customer_count,
    sum(bought_before)::BIGINT AS purchases_before,
    sum(bought_after)::BIGINT AS purchases_after,
    sum(paid_before)::DECIMAL(20, 2) AS spend_before,
    sum(paid_after)::DECIMAL(20, 2) AS spend_after,
    count(*) FILTER (bought_before > 0 AND bought_after = 0) AS stopped_buying
FROM per_customer GROUP BY ALL
