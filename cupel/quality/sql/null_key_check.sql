SELECT arrival_no, order_id, customer_id,
    CASE WHEN order_id IS NULL THEN 'NULL value in order_id' END AS quarantine_reason
FROM raw_orders
