-- uses: calls_and_their_ends AS calls, transcript_sentiment, transcript_category
SELECT
    call_category,
    opened.overall_sentiment AS opening_sentiment,
    closed.overall_sentiment AS closing_sentiment,
    count(*) AS calls,
    count(*) / sum(count(*)) OVER (PARTITION BY call_category, opened.overall_sentiment) AS share
FROM first_and_last_lines
LEFT JOIN transcript_category ON transcript_category.transcript = whole
JOIN transcript_sentiment AS opened ON opened.transcript = opening
JOIN transcript_sentiment AS closed ON closed.transcript = closing
GROUP BY call_category, opened.overall_sentiment, closed.overall_sentiment
