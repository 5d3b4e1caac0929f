-- uses: enriched_calls
SELECT * FROM enriched_calls WHERE call_date >= (SELECT max(call_date) - 29 FROM calls)
