-- uses: transcript_sentiment
SELECT call_id, sentiment_polarity FROM calls LEFT JOIN transcript_sentiment USING (transcript)
