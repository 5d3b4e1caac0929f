-- uses: accepted_records
SELECT
    try_cast(fields[1] AS BIGINT) AS transaction_id,
    try_cast(fields[2] AS BIGINT) AS customer_id,
    try_cast(fields[3] AS DATE) AS purchase_date,
    fields[4] AS product_category,
    fields[5] AS product_name,
    try_cast(fields[6] AS DECIMAL(10, 2)) AS amount,
    try_cast(fields[7] AS BIGINT) AS quantity
FROM accepted_records WHERE feed = 'purchases'
