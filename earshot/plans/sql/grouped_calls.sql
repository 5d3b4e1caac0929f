-- uses: labelled_calls
-- The calls to summarize, by category.
SELECT call_category, transcript FROM labelled_calls WHERE call_category IS NOT NULL
