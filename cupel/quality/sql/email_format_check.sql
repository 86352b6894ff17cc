SELECT arrival_no, customer_id, email,
    if(regexp_full_match(email, '[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+\n?'),
        NULL, 'Invalid email format') AS quarantine_reason
FROM raw_customers
