SELECT arrival_no, order_item_id, quantity, price, line_total,
    CASE WHEN quantity <= 0 OR price <= 0 OR line_total <= 0
        THEN $$Non-positive value in ['quantity', 'price', 'line_total']$$ END AS quarantine_reason
FROM raw_order_items
