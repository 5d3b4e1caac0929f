-- uses: parsed_replies
SELECT checked_field, bad_value, count(*) AS occurrences FROM (
    SELECT 'call_category' AS checked_field, label AS bad_value FROM parsed_replies
    WHERE task = 'classify' AND label NOT IN (SELECT category FROM call_categories)
    UNION ALL
    SELECT 'overall_sentiment', label FROM parsed_replies
    WHERE task = 'sentiment' AND label NOT IN ('positive', 'negative', 'neutral', 'mixed')
    UNION ALL
    SELECT 'loyalty_tier', loyalty_tier FROM customers
    WHERE loyalty_tier NOT IN ('bronze', 'silver', 'gold', 'platinum')
    UNION ALL
    SELECT 'region', region FROM customers
    WHERE region NOT IN ('Northeast', 'Southeast', 'Midwest', 'Southwest', 'West')
)
WHERE bad_value IS NOT NULL GROUP BY ALL
