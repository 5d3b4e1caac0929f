-- uses: grouped_calls, content_words
WITH weights AS (
    SELECT call_category, word, count(*) AS weight
    FROM grouped_calls JOIN (SELECT DISTINCT transcript, word FROM content_words) USING (transcript)
    GROUP BY ALL
), sentences AS (
    SELECT DISTINCT call_category, trim(piece, ' ' || chr(9) || chr(13)) AS sentence
    FROM grouped_calls JOIN caller_lines USING (transcript),
        unnest(string_split(regexp_replace(line, '([.!?]) ', '\1' || chr(10), 'g'), chr(10)))
            AS pieces (piece)
), sentence_words AS (
    SELECT DISTINCT
        call_category,
        sentence,
        unnest(regexp_extract_all(lower(replace(sentence, '’', '''')), '[\p{L}\p{N}'']+')) AS word
    FROM sentences
), scored AS (
    SELECT
        call_category,
        sentence,
        list(word ORDER BY word) AS subject,
        sum(weight) / count(*) AS score
    FROM sentence_words JOIN weights USING (call_category, word)
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT
    call_category,
    (row_number() OVER (PARTITION BY call_category ORDER BY score DESC, sentence))::INT AS rank,
    sentence,
    score
FROM (SELECT call_category, subject, score, min(sentence) AS sentence FROM scored GROUP BY ALL)
QUALIFY rank <= 3
