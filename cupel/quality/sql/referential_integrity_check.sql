SELECT arrival_no, order_item_id, product_id,
    if(product_id IN (SELECT product_id FROM raw_products),
        NULL, 'product_id not found in product_id') AS quarantine_reason
FROM raw_order_items
