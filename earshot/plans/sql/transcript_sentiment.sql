-- uses: caller_words
-- Cue counts, label and polarity of each transcript in which the caller speaks.
WITH cues AS (
    SELECT
        transcript,
        CASE kind WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END
            * if(bool_or(kind = 'negator') OVER before, -1, 1) AS side
    FROM caller_words LEFT JOIN lexicon USING (word)
    WINDOW before AS (
        PARTITION BY transcript, line_no ORDER BY word_no ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
    )
), counts AS (
    SELECT transcript, count(*) FILTER (side = 1) AS p, count(*) FILTER (side = -1) AS n
    FROM cues GROUP BY transcript
)
SELECT
    transcript,
    p AS positive_cues,
    n AS negative_cues,
    CASE
        WHEN p + n = 0 THEN 'neutral'
        WHEN p > 0 AND n > 0 AND p <= 2 * n AND n <= 2 * p THEN 'mixed'
        WHEN p > n THEN 'positive'
        ELSE 'negative'
    END AS overall_sentiment,
    (round(100 * (p - n) / greatest(p + n, 1)) / 100)::DECIMAL(4, 2) AS sentiment_polarity
FROM counts
