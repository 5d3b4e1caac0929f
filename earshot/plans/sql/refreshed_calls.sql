-- uses: enriched_after_changes
SELECT
    *,
    NOT EXISTS (
        SELECT 1 FROM call_transcripts AS earlier
        WHERE earlier.call_id IS NOT DISTINCT FROM refreshed.call_id
            AND earlier.transcript IS NOT DISTINCT FROM refreshed.transcript
    ) AS text_is_new
FROM enriched_after_changes AS refreshed
