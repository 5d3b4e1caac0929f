-- uses: transcript_sentiment, transcript_category
-- Each call with its labels and its score.
SELECT
    calls.*,
    overall_sentiment,
    call_category,
    sentiment_polarity,
    CASE overall_sentiment
        WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 WHEN 'neutral' THEN 0 WHEN 'mixed' THEN 0
    END AS score
FROM calls
LEFT JOIN transcript_sentiment USING (transcript)
LEFT JOIN transcript_category USING (transcript)
