-- uses: recent_calls
SELECT
    * EXCLUDE (overall_sentiment),
    ((SELECT max(call_date) FROM calls) - call_date)::INT AS days_ago
FROM recent_calls WHERE overall_sentiment = 'negative'
