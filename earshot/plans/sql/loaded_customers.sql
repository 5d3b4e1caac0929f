-- uses: accepted_records
SELECT
    try_cast(fields[1] AS BIGINT) AS customer_id,
    fields[2] AS customer_name,
    fields[3] AS email,
    fields[4] AS age_group,
    fields[5] AS region,
    fields[6] AS loyalty_tier,
    try_cast(fields[7] AS DATE) AS signup_date
FROM accepted_records WHERE feed = 'customers'
