SELECT 'orders' AS source_table,
    concat_ws(',',
        CASE WHEN customer_id IS NULL THEN 'required' END,
        CASE WHEN order_date > TIMESTAMP '2025-01-01' THEN 'future_date' END,
        CASE WHEN parent.customer_id IS NULL THEN 'parent' END) AS broken_rules,
    count(*) AS row_count, sum(total_amount) AS amount
FROM bronze_orders LEFT JOIN bronze_customers parent USING (customer_id) GROUP BY ALL
UNION ALL
SELECT 'order_items',
    concat_ws(',',
        CASE WHEN order_id IS NULL OR product_id IS NULL THEN 'required' END,
        CASE WHEN quantity <= 0 OR price <= 0 THEN 'positive' END,
        CASE WHEN parent.order_id IS NULL THEN 'parent' END),
    count(*), sum(line_total)
FROM bronze_order_items LEFT JOIN bronze_orders parent USING (order_id) GROUP BY ALL
