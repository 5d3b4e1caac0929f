-- uses: transcript_turns
-- Each caller sentence as a call of its own.
SELECT
    'Customer:' || unnest(regexp_split_to_array(utterance, '[.!?] ')) AS transcript
FROM transcript_turns WHERE speaker IS DISTINCT FROM 'agent'
