-- uses: enriched_calls
SELECT * FROM enriched_calls WHERE overall_sentiment = 'negative'
