-- uses: caller_runs
-- Two texts are within one edit when a star, put into one or in place of one of its characters,
-- can make it equal to the other with a star.
WITH spellings AS (
    SELECT DISTINCT span, spelling, NULL AS product_name FROM caller_runs
    UNION ALL
    SELECT span, spelling, product_name FROM product_words WHERE span > 0
), starred AS (
    SELECT
        span, spelling, product_name,
        unnest([
            spelling[:cut] || '*' || spelling[cut + 1:],
            spelling[:cut] || '*' || spelling[cut + 2:]
        ]) AS pattern
    FROM spellings, unnest(range(length(spelling) + 1)) AS cuts (cut)
), near AS (
    SELECT DISTINCT span, run.spelling, name.product_name, run.spelling <> name.spelling AS edited
    FROM starred AS run JOIN starred AS name USING (span, pattern)
    WHERE run.product_name IS NULL AND name.product_name IS NOT NULL
), best AS (
    SELECT transcript, product_name, edited::INT AS edits
    FROM caller_runs JOIN near USING (span, spelling)
    QUALIFY row_number() OVER (
        PARTITION BY transcript ORDER BY line_no, word_no, span DESC, edited, product_name
    ) = 1
)
SELECT call_id, product_name, edits FROM calls LEFT JOIN best USING (transcript)
