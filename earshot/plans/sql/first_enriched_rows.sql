-- uses: enriched_calls
SELECT * FROM enriched_calls ORDER BY ALL NULLS LAST LIMIT 5
