-- uses: transcript_category
SELECT call_id, call_category, coalesce(cue_matches, 0) AS cue_matches, second_category
FROM calls LEFT JOIN transcript_category USING (transcript)
