-- uses: customer_insights
-- All eight metrics for each `cell` of `calls_in_cells`, which a user of this file supplies.
SELECT * FROM (
    SELECT
        cell,
        count(call_id) AS total_calls,
        (round(100 * sum(score) / count(score)) / 100)::DECIMAL(4, 2) AS avg_sentiment,
        count(*) FILTER (score = -1) AS negative_call_count,
        count(*) FILTER (score = 1) AS positive_call_count
    FROM calls_in_cells GROUP BY cell
) JOIN (
    SELECT
        cell AS customer_cell,
        count(customer_id) AS total_customers,
        (round(100 * sum(total_spend) / count(total_spend)) / 100)::DECIMAL(20, 2)
            AS avg_total_spend,
        (round(100 * sum(total_transactions) / count(total_transactions)) / 100)::DECIMAL(20, 2)
            AS avg_transactions,
        sum(negative_call_count)::BIGINT AS total_negative_calls
    FROM (SELECT DISTINCT cell, customer_id FROM calls_in_cells)
    LEFT JOIN customer_insights USING (customer_id)
    GROUP BY cell
) ON cell IS NOT DISTINCT FROM customer_cell
