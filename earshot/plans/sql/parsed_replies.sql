SELECT DISTINCT
    reply_id, call_id, task,
    CASE WHEN NOT is_valid THEN 'invalid' WHEN label IS NULL THEN 'empty' ELSE 'ok' END AS status,
    label
FROM (
    SELECT
        *,
        coalesce(json_valid(body), false) AS is_valid,
        json_extract_string(
            if(is_valid, body, NULL),
            if(task = 'sentiment', '$.categories[0].sentiment', '$.labels[0]')
        ) AS label
    FROM model_replies
)
