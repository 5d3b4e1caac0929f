-- uses: staged_records
-- Each non-empty field of the data records, with the types that it fits.
SELECT
    file_name, feed, record_no, column_no, value,
    len(fields) AS width,
    regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS BIGINT) IS NOT NULL AS is_bigint,
    regexp_full_match(value, '[+-]?\d+(\.\d+)?') AS is_decimal,
    is_decimal AND try_cast(value AS DECIMAL(10, 2)) IS NOT NULL AS is_amount,
    regexp_full_match(value, '\d{4}-\d\d-\d\d') AND try_cast(value AS DATE) IS NOT NULL AS is_date
FROM staged_records, unnest(fields) WITH ORDINALITY AS numbered (value, column_no)
WHERE record_no > 0 AND value IS NOT NULL
