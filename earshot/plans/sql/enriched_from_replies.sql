-- uses: enriched_calls, parsed_replies
WITH latest AS (
    SELECT call_id, task, label
    FROM parsed_replies JOIN model_replies USING (reply_id, call_id, task)
    WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY call_id, task ORDER BY replied_at DESC, reply_id DESC
    ) = 1
)
SELECT
    e.* EXCLUDE (overall_sentiment, call_category),
    coalesce(s.label, overall_sentiment) AS overall_sentiment,
    coalesce(c.label, call_category) AS call_category,
    if(s.label IS NULL, 'rule', 'model') AS sentiment_source,
    if(c.label IS NULL, 'rule', 'model') AS category_source
FROM enriched_calls AS e
LEFT JOIN latest AS s ON s.call_id = e.call_id AND s.task = 'sentiment'
LEFT JOIN latest AS c ON c.call_id = e.call_id AND c.task = 'classify'
