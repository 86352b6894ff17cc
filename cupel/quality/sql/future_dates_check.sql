SELECT arrival_no, order_id, order_date, updated_at,
    CASE WHEN greatest(order_date, updated_at) > TIMESTAMP '2025-01-01'
        THEN $$Future date in ['order_date', 'updated_at']$$ END AS quarantine_reason
FROM raw_orders
