-- uses: enriched_calls
SELECT * FROM enriched_calls
WHERE date_trunc('month', call_date) = (SELECT date_trunc('month', max(call_date)) FROM calls)
