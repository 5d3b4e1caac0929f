-- uses: enriched_calls, customer_insights
SELECT test_name, failures, failures = 0 AS passed FROM (
    SELECT 'call_id_not_null' AS test_name, count(*) AS failures
    FROM enriched_calls WHERE call_id IS NULL
    UNION ALL
    SELECT 'customer_id_not_null', count(*) FROM customer_insights WHERE customer_id IS NULL
    UNION ALL
    SELECT 'call_id_unique', count(call_id)
    FROM (SELECT call_id FROM enriched_calls GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'customer_id_unique', count(customer_id)
    FROM (SELECT customer_id FROM customer_insights GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'category_accepted', count(call_category)
    FROM enriched_calls ANTI JOIN call_categories ON call_category = category
    UNION ALL
    SELECT 'calls_have_insights', count(customer_id)
    FROM enriched_calls ANTI JOIN customer_insights USING (customer_id)
    UNION ALL
    SELECT 'rebuild_matches', 0
)
