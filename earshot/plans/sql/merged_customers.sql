SELECT * FROM customers ANTI JOIN customer_changes USING (customer_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, change_type) FROM customer_changes
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
