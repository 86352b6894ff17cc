SELECT arrival_no, product_id, CASE
    WHEN product_id IS NULL OR product_name IS NULL OR category_id IS NULL
        THEN $$NULL value in required fields ['product_id', 'product_name', 'category_id']$$
    WHEN price <= 0 OR stock_qty <= 0 THEN $$Non-positive value in ['price', 'stock_qty']$$
    WHEN updated_at > TIMESTAMP '2025-01-01' THEN $$Future date in ['updated_at']$$
    WHEN category_id NOT IN (SELECT category_id FROM bronze_categories)
        THEN 'category_id not found in category_id'
    END AS quarantine_reason
FROM raw_products
