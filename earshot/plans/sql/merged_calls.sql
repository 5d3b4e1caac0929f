SELECT * FROM call_transcripts ANTI JOIN call_changes USING (call_id)
UNION ALL
SELECT call_id, customer_id, call_date, transcript FROM call_changes
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
