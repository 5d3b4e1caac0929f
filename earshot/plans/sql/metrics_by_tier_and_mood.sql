-- uses: calls_by_tier_and_mood AS calls_in_cells, group_metrics
SELECT unnest(cell), total_calls, avg_sentiment, negative_call_count, avg_total_spend
FROM group_metrics
