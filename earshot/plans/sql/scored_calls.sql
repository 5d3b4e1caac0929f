-- uses: labelled_calls, profiles
-- The enriched calls with their scores, and a number that grows from the oldest call to the latest.
SELECT
    labelled_calls.*,
    customer_name,
    region,
    loyalty_tier,
    rank() OVER (
        ORDER BY call_date NULLS FIRST, call_id NULLS FIRST, transcript NULLS FIRST
    ) AS lateness
FROM labelled_calls LEFT JOIN profiles USING (customer_id)
