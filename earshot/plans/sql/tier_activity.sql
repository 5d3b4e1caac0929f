WITH tiers AS (
    SELECT
        loyalty_tier,
        list_position(['bronze', 'silver', 'gold', 'platinum'], loyalty_tier) AS level,
        count(DISTINCT c.customer_id) AS customer_count,
        count(p.customer_id) AS purchase_count,
        (round(100 * purchase_count / customer_count) / 100)::DECIMAL(20, 2) AS avg_purchases
    FROM (SELECT DISTINCT customer_id, loyalty_tier FROM customers) AS c
    LEFT JOIN purchases AS p ON p.customer_id = c.customer_id
    WHERE c.customer_id IS NOT NULL GROUP BY loyalty_tier
)
SELECT tiers.* EXCLUDE (level), tiers.avg_purchases > below.avg_purchases AS above_lower_tier
FROM tiers LEFT JOIN tiers AS below ON below.level = tiers.level - 1
