-- uses: row_counts
WITH filled AS (
    SELECT 'customers' AS table_name, 'customer_id' AS key_name, count(COLUMNS(*)) FROM customers
    UNION ALL BY NAME
    SELECT 'purchases' AS table_name, 'transaction_id' AS key_name, count(COLUMNS(*)) FROM purchases
    UNION ALL BY NAME
    SELECT 'call_transcripts' AS table_name, 'call_id' AS key_name, count(COLUMNS(*))
    FROM call_transcripts
)
SELECT
    table_name,
    column_name,
    row_count AS total_rows,
    row_count - filled_rows AS null_rows,
    column_name = key_name AS is_key,
    NOT (is_key AND null_rows > 0) AS passed
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, key_name))
    INTO NAME column_name VALUE filled_rows
) JOIN row_counts USING (table_name)
