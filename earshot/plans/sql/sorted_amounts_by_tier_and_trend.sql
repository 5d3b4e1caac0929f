-- uses: call_rollup
SELECT loyalty_tier, sentiment_trend, list(amount ORDER BY amount) AS amounts
FROM purchases JOIN call_rollup USING (customer_id)
WHERE amount IS NOT NULL GROUP BY ALL
