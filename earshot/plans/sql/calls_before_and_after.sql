-- uses: merged_calls
SELECT *, -1 AS build FROM call_transcripts UNION ALL SELECT *, 1 FROM merged_calls
