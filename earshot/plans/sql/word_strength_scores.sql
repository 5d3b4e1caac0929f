WITH spoken AS (
    SELECT
        transcript,
        unnest(regexp_extract_all(lower(replace(transcript, '’', '''')), '[\p{L}\p{N}'']+')) AS word
    FROM (SELECT DISTINCT transcript FROM call_transcripts)
), scores AS (
    SELECT transcript, sum(coalesce(strength, 0))::BIGINT AS model_score
    FROM spoken LEFT JOIN lexicon USING (word) GROUP BY transcript
)
SELECT
    call_id,
    ['negative', 'neutral', 'positive'][sign(model_score) + 2] AS model_label,
    model_score
FROM call_transcripts LEFT JOIN scores USING (transcript)
