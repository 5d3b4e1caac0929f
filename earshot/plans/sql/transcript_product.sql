-- uses: caller_runs
-- The first product that the caller names in each transcript.
SELECT transcript, product_name, product_category
FROM caller_runs JOIN product_words USING (span, spelling)
QUALIFY row_number() OVER (
    PARTITION BY transcript ORDER BY line_no, word_no, span DESC, product_name
) = 1
