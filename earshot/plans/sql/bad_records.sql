-- uses: staged_values
WITH typed_columns (feed, column_no, column_name, kind) AS (
    VALUES
        ('customers', 1, 'customer_id', 'bigint'),
        ('customers', 7, 'signup_date', 'date'),
        ('purchases', 1, 'transaction_id', 'bigint'),
        ('purchases', 2, 'customer_id', 'bigint'),
        ('purchases', 3, 'purchase_date', 'date'),
        ('purchases', 6, 'amount', 'amount'),
        ('purchases', 7, 'quantity', 'bigint'),
        ('call_transcripts', 1, 'call_id', 'bigint'),
        ('call_transcripts', 2, 'customer_id', 'bigint'),
        ('call_transcripts', 3, 'call_date', 'date')
), misshapen AS (
    SELECT file_name, record_no, feed FROM staged_records
    WHERE record_no > 0 AND len(fields) <> if(feed = 'call_transcripts', 4, 7)
)
SELECT
    file_name, record_no, feed,
    'bad_value' AS reason,
    arg_min(column_name, column_no) AS column_name,
    arg_min(value, column_no) AS raw_value
FROM staged_values
JOIN typed_columns USING (feed, column_no)
ANTI JOIN misshapen USING (file_name, record_no)
WHERE NOT CASE kind WHEN 'bigint' THEN is_bigint WHEN 'date' THEN is_date ELSE is_amount END
GROUP BY file_name, record_no, feed
UNION ALL
SELECT *, 'field_count', NULL, NULL FROM misshapen
