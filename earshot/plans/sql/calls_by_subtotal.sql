-- uses: scored_calls
SELECT
    call_id, customer_id, score,
    struct_pack(
        grouped_by,
        region := if(grouped_by IN ('both', 'region'), region, NULL),
        call_category := if(grouped_by IN ('both', 'category'), call_category, NULL)
    ) AS cell
FROM (SELECT *, unnest(['both', 'region', 'category', 'none']) AS grouped_by FROM scored_calls)
