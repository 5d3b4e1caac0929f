-- uses: caller_lines
-- Each caller word with its place and the words of its line.
SELECT transcript, line_no, word_no, word, words
FROM caller_lines, unnest(words) WITH ORDINALITY AS numbered (word, word_no)
