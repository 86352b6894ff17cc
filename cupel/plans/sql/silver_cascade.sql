WITH strict_products AS (
    SELECT product_id,
        CASE WHEN category.category_id IS NULL THEN 'categories' END AS missing_parent
    FROM silver_products LEFT JOIN silver_categories category USING (category_id)),
strict_orders AS (
    SELECT order_id, CASE WHEN buyer.customer_id IS NULL THEN 'customers' END AS missing_parent
    FROM silver_orders LEFT JOIN silver_customers buyer USING (customer_id))
SELECT 'products' AS source_table, product_id AS record_id, missing_parent FROM strict_products
UNION ALL SELECT 'orders', order_id, missing_parent FROM strict_orders
UNION ALL SELECT 'order_items', order_item_id, CASE
    WHEN order_id NOT IN (SELECT order_id FROM strict_orders WHERE missing_parent IS NULL)
        THEN 'orders'
    WHEN product_id NOT IN (SELECT product_id FROM strict_products WHERE missing_parent IS NULL)
        THEN 'products' END
FROM silver_order_items
