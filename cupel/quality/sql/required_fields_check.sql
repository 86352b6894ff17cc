SELECT arrival_no, customer_id,
    CASE WHEN first_name IS NULL OR last_name IS NULL OR country IS NULL OR city IS NULL
        THEN $$NULL value in required fields ['first_name', 'last_name', 'country', 'city']$$
    END AS quarantine_reason
FROM raw_customers
