SELECT arrival_no, order_id, customer_id, order_date, CASE
    WHEN order_id IS NULL THEN 'NULL value in order_id'
    WHEN arrival_no > min(arrival_no) OVER (PARTITION BY order_id IS NULL, customer_id, order_date)
        THEN $$DUPLICATE on ['customer_id', 'order_date']$$
    END AS quarantine_reason
FROM raw_orders
