-- uses: labelled_calls
SELECT array_to_string(words[word_no:word_no + 2], ' ') AS phrase, count(*) AS occurrences
FROM labelled_calls JOIN caller_words USING (transcript)
WHERE score = -1 AND word_no + 2 <= len(words)
GROUP BY ALL
