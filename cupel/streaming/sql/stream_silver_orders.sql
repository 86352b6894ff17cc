SELECT arrival_no, order_id, customer_id,
    CASE WHEN bronze_reason IS NOT NULL THEN 'BRONZE'
        WHEN silver_reason IS NOT NULL THEN 'SILVER' END AS rejected_in,
    coalesce(bronze_reason, silver_reason) AS quarantine_reason
FROM judged WHERE source_table = 'orders'
