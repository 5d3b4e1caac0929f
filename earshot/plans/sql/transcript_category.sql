-- uses: caller_words
-- The two best categories of each transcript that has a cue.
WITH runs AS (
    SELECT transcript, unnest([word, word || ' ' || words[word_no + 1]]) AS cue FROM caller_words
), scores AS (
    SELECT transcript, category_id, category, count(*) AS matches
    FROM runs JOIN (SELECT *, unnest(cues) AS cue FROM call_categories) USING (cue)
    GROUP BY ALL
)
SELECT
    transcript,
    list(category ORDER BY matches DESC, category_id)[1] AS call_category,
    max(matches) AS cue_matches,
    list(category ORDER BY matches DESC, category_id)[2] AS second_category
FROM scores GROUP BY transcript
