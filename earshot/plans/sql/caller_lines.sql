-- uses: calls
-- Each caller line of each distinct transcript, with its words.
SELECT
    transcript,
    line_no,
    regexp_replace(raw_line, '^[ \t]*customer:', '', 'i') AS line,
    regexp_extract_all(lower(replace(line, '’', '''')), '[\p{L}\p{N}'']+') AS words
FROM (SELECT DISTINCT transcript FROM calls),
    unnest(string_split(transcript, chr(10))) WITH ORDINALITY AS lines (raw_line, line_no)
WHERE NOT regexp_matches(raw_line, '^[ \t]*agent:', 'i')
