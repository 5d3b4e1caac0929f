-- uses: labelled_calls
SELECT
    call_category,
    period,
    count(DISTINCT customer_id) AS callers,
    count(DISTINCT customer_id) FILTER (score = -1) AS complainers
FROM (SELECT *, unnest([strftime(call_date, '%Y-%m'), 'all']) AS period FROM labelled_calls)
WHERE customer_id IS NOT NULL AND call_date IS NOT NULL AND call_category IS NOT NULL
GROUP BY ALL
