-- uses: labelled_calls
WITH steps AS (
    SELECT
        call_category AS from_category,
        overall_sentiment AS from_sentiment,
        lead(overall_sentiment) OVER (
            PARTITION BY customer_id ORDER BY call_date, call_id NULLS FIRST, transcript
        ) AS to_sentiment
    FROM (SELECT DISTINCT * FROM labelled_calls)
    WHERE customer_id IS NOT NULL AND call_date IS NOT NULL AND overall_sentiment IS NOT NULL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_category, from_sentiment) AS share
FROM (SELECT *, count(*) AS transitions FROM steps WHERE to_sentiment IS NOT NULL GROUP BY ALL)
