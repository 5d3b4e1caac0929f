-- uses: labelled_calls
WITH days AS (
    SELECT call_category, call_date, count(*) AS complaints, count(DISTINCT customer_id) AS callers
    FROM labelled_calls
    WHERE score = -1 AND call_date IS NOT NULL AND call_category IS NOT NULL GROUP BY ALL
)
SELECT
    days.call_category,
    days.call_date,
    days.complaints,
    coalesce(sum(earlier.complaints), 0) / 28 AS baseline,
    days.callers AS affected_customers
FROM days LEFT JOIN days AS earlier
    ON earlier.call_category = days.call_category
    AND days.call_date - earlier.call_date BETWEEN 1 AND 28
GROUP BY ALL
HAVING days.complaints >= 5 AND 28 * days.complaints > 3 * coalesce(sum(earlier.complaints), 0)
