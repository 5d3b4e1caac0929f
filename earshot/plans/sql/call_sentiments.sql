-- uses: transcript_sentiment
SELECT
    call_id,
    coalesce(positive_cues, 0) AS positive_cues,
    coalesce(negative_cues, 0) AS negative_cues,
    overall_sentiment
FROM calls LEFT JOIN transcript_sentiment USING (transcript)
