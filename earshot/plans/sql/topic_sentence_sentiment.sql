-- uses: sentences_as_calls AS calls, labelled_calls
SELECT
    call_category,
    count(*) AS sentences,
    count(*) FILTER (score = -1) AS negative_sentences,
    count(*) FILTER (score = 1) AS positive_sentences,
    (round(100 * sum(score) / count(score)) / 100)::DECIMAL(4, 2) AS avg_sentiment
FROM labelled_calls WHERE call_category IS NOT NULL GROUP BY ALL
