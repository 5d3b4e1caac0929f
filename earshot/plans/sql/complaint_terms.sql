-- uses: labelled_calls, content_words
SELECT
    call_category,
    word,
    (row_number() OVER (
        PARTITION BY call_category
        ORDER BY negative_calls / mentions DESC, negative_calls DESC, word
    ))::INT AS rank,
    mentions AS calls,
    negative_calls,
    negative_calls / mentions AS negative_share
FROM (
    SELECT call_category, word, count(*) AS mentions, count(*) FILTER (score = -1) AS negative_calls
    FROM labelled_calls
    JOIN (SELECT DISTINCT transcript, word FROM content_words) USING (transcript)
    WHERE call_category IS NOT NULL GROUP BY ALL
)
WHERE negative_calls >= 5
QUALIFY rank <= 10
