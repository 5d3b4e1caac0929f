-- uses: labelled_calls
SELECT
    call_category,
    overall_sentiment,
    count(*) AS calls,
    count(*) FILTER (followed) AS followed_up_calls,
    count(*) FILTER (followed) / count(*) AS repeat_rate
FROM (
    SELECT
        *,
        EXISTS (
            SELECT 1 FROM labelled_calls AS later
            WHERE later.customer_id = c.customer_id
                AND later.call_category = c.call_category
                AND later.call_date - c.call_date BETWEEN 1 AND 7
        ) AS followed
    FROM labelled_calls AS c
    WHERE customer_id IS NOT NULL AND call_date IS NOT NULL AND call_category IS NOT NULL
)
GROUP BY ALL
