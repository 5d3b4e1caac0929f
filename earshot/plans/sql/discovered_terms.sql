-- uses: content_words
WITH terms AS (
    SELECT transcript, word AS term FROM content_words
    UNION
    SELECT a.transcript, a.word || ' ' || b.word
    FROM content_words AS a JOIN content_words AS b
        ON a.transcript = b.transcript AND a.line_no = b.line_no AND a.word_no + 1 = b.word_no
)
SELECT
    term,
    (row_number() OVER (ORDER BY count(*) DESC, term))::INT AS rank,
    count(*) AS calls,
    min(call_id) AS example_call_id
FROM calls JOIN terms USING (transcript)
GROUP BY term HAVING 2 * count(*) <= (SELECT count(*) FROM calls)
QUALIFY rank <= 50
