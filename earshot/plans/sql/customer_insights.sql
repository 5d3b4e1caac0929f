-- uses: call_rollup, spend_metrics
SELECT * FROM call_rollup LEFT JOIN spend_metrics USING (customer_id)
