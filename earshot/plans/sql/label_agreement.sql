-- uses: labelled_calls
SELECT *, pairs / sum(pairs) OVER (PARTITION BY label_kind, reviewed_label) AS share
FROM (
    SELECT label_kind, reviewed_label, rule_label, count(*) AS pairs
    FROM (
        SELECT
            unnest(['sentiment', 'category']) AS label_kind,
            unnest([sentiment, category]) AS reviewed_label,
            unnest([overall_sentiment, call_category]) AS rule_label
        FROM labelled_calls JOIN call_reviews USING (call_id)
    )
    WHERE reviewed_label IS NOT NULL GROUP BY ALL
)
