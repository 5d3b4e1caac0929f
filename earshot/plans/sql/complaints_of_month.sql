-- uses: calls_in_month
SELECT
    call_category,
    (row_number() OVER (ORDER BY count(*) DESC, call_category NULLS LAST))::INT AS rank,
    date_trunc('month', min(call_date))::DATE AS month_start,
    count(*) AS complaints
FROM calls_in_month WHERE overall_sentiment = 'negative' GROUP BY call_category
