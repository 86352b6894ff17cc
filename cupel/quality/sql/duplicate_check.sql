SELECT arrival_no, order_item_id, order_id, product_id,
    CASE WHEN arrival_no > min(arrival_no) OVER (PARTITION BY order_id, product_id)
        THEN $$DUPLICATE on ['order_id', 'product_id']$$ END AS quarantine_reason
FROM raw_order_items
