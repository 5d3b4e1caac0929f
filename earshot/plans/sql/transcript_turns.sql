WITH lines AS (
    SELECT
        call_id,
        list_filter(
            list_transform(
                string_split(transcript, chr(10)), lambda line: trim(line, ' ' || chr(9) || chr(13))
            ),
            lambda line: line <> ''
        ) AS spoken
    FROM call_transcripts
)
SELECT
    call_id,
    turn_no::INT AS turn_no,
    nullif(lower(regexp_extract(line, '^(agent|customer):', 1, 'i')), '') AS speaker,
    regexp_replace(line, '^(agent|customer):[ \t\r]*', '', 'i') AS utterance
FROM lines, unnest(spoken) WITH ORDINALITY AS turns (line, turn_no)
