-- uses: call_rollup
SELECT call_id, customer_id, score, struct_pack(call_category, sentiment_trend) AS cell
FROM scored_calls LEFT JOIN call_rollup USING (customer_id)
