-- uses: caller_words, product_words
-- Every run of caller words that has as many words as some product name.
SELECT
    transcript, line_no, word_no, span,
    array_to_string(words[word_no:word_no + span - 1], ' ') AS spelling
FROM caller_words, unnest((SELECT list(DISTINCT span) FROM product_words)) AS spans (span)
WHERE span > 0 AND word_no + span - 1 <= len(words)
