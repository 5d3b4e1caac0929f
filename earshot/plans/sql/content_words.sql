-- uses: caller_words, product_words
-- The caller words that name a subject.
SELECT transcript, line_no, word_no, word
FROM caller_words
WHERE length(word) >= 3
    AND NOT regexp_matches(word, '\p{N}')
    AND word NOT IN (SELECT word FROM lexicon)
    AND word NOT IN (SELECT unnest(name_words) FROM product_words)
