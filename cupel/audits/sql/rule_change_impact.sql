WITH compared AS (
    SELECT source_table, coalesce(total_amount, line_total) AS amount,
        CASE
            WHEN silver_reason LIKE 'NULL%' THEN 'required'
            WHEN silver_reason LIKE 'Non-positive%' THEN 'positive'
            WHEN silver_reason LIKE 'Future%' THEN 'future_date'
            WHEN silver_reason IS NOT NULL THEN 'parent'
        END AS current_check,
        CASE source_table WHEN 'orders' THEN CASE
            WHEN customer_id IS NULL OR order_date IS NULL OR total_amount IS NULL THEN 'required'
            WHEN total_amount <= 0 THEN 'positive'
            WHEN order_date > TIMESTAMP '2025-01-01' THEN 'future_date'
            WHEN customer_id NOT IN (SELECT customer_id FROM bronze_customers) THEN 'parent'
        END ELSE CASE
            WHEN order_id IS NULL OR product_id IS NULL OR line_total IS NULL THEN 'required'
            WHEN quantity <= 0 OR price <= 0 OR line_total <= 0 THEN 'positive'
            WHEN order_id NOT IN (SELECT order_id FROM bronze_orders) THEN 'parent'
        END END AS proposed_check
    FROM judged WHERE bronze_reason IS NULL AND source_table IN ('orders', 'order_items'))
SELECT source_table, current_check, proposed_check, count(*) AS row_count, sum(amount) AS amount
FROM compared GROUP BY ALL
