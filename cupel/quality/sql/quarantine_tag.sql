SELECT arrival_no, landed_at, order_id, customer_id, order_date, total_amount, status, updated_at,
    source_table, coalesce(bronze_reason, silver_reason) AS quarantine_reason,
    TIMESTAMP '2025-01-01' AS quarantined_at,
    if(bronze_reason IS NULL, 'SILVER', 'BRONZE') AS pipeline_layer
FROM judged WHERE source_table = 'orders' AND quarantine_reason IS NOT NULL
