-- uses: discovered_terms
WITH runs AS (
    SELECT transcript, unnest([word, word || ' ' || words[word_no + 1]]) AS term FROM caller_words
), best AS (
    SELECT transcript, term, count(*) AS matches
    FROM runs JOIN discovered_terms USING (term) WHERE rank <= 20
    GROUP BY transcript, term, rank
    QUALIFY row_number() OVER (
        PARTITION BY transcript ORDER BY count(*) DESC, contains(term, ' ') DESC, rank
    ) = 1
)
SELECT call_id, term AS discovered_category, coalesce(matches, 0) AS matches
FROM calls LEFT JOIN best USING (transcript)
