-- uses: staged_values
WITH headers AS (
    SELECT file_name, feed, fields, len(fields) AS width FROM staged_records WHERE record_no = 0
), names AS (
    SELECT feed, column_no, coalesce(lower(name), '') AS column_name
    FROM headers, unnest(fields) WITH ORDINALITY AS numbered (name, column_no)
    GROUP BY feed, column_no, column_name
    QUALIFY row_number() OVER (PARTITION BY feed, column_no ORDER BY count(*) DESC, column_name) = 1
), tallies AS (
    SELECT
        feed, column_no,
        count(*) AS filled,
        count(*) FILTER (is_bigint) AS bigints,
        count(*) FILTER (is_decimal) AS decimals,
        count(*) FILTER (is_date) AS dates
    FROM staged_values SEMI JOIN headers USING (file_name, width)
    GROUP BY ALL
)
SELECT
    feed,
    column_no::INT AS column_no,
    column_name,
    CASE
        WHEN 10 * bigints >= 9 * filled THEN 'bigint'
        WHEN 10 * decimals >= 9 * filled THEN 'decimal'
        WHEN 10 * dates >= 9 * filled THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    coalesce(filled, 0) AS filled_values,
    CASE inferred_type
        WHEN 'bigint' THEN filled - bigints
        WHEN 'decimal' THEN filled - decimals
        WHEN 'date' THEN filled - dates
        ELSE 0
    END AS misfit_values
FROM names LEFT JOIN tallies USING (feed, column_no)
