WITH newest AS (
    FROM landed QUALIFY row_number() OVER (
        PARTITION BY source_table, record_id
        ORDER BY updated_at DESC NULLS LAST, arrival_no DESC) = 1),
corrected AS (
    FROM newest WHERE CASE source_table
        WHEN 'customers'
            THEN regexp_full_match(email, '[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+\n?')
        WHEN 'categories' THEN category_name IS NOT NULL
        WHEN 'products' THEN product_name IS NOT NULL AND coalesce(price > 0, true)
        WHEN 'orders' THEN customer_id IN (SELECT customer_id FROM bronze_customers)
            AND coalesce(order_date <= TIMESTAMP '2025-01-01', true)
        ELSE order_id IN (SELECT order_id FROM bronze_orders) AND product_id IS NOT NULL
            AND coalesce(quantity > 0, true) AND coalesce(price > 0, true)
        END)
SELECT source_table, record_id, silver_reason AS quarantine_reason, judged.arrival_no,
    corrected.arrival_no AS corrected_arrival_no
FROM judged JOIN corrected USING (source_table, record_id)
WHERE silver_reason IS NOT NULL
