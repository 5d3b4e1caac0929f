-- The first and the last spoken caller line of each call that has at least two.
SELECT transcript AS whole, lines[1] AS opening, lines[-1] AS closing
FROM (
    SELECT
        transcript,
        list_filter(
            string_split(transcript, chr(10)),
            lambda line: regexp_matches(
                regexp_replace(line, '^[ \t]*(agent:.*|customer:)', '', 'i'), '[\p{L}\p{N}''’]'
            )
        ) AS lines
    FROM call_transcripts
)
WHERE len(lines) > 1
