WITH runs(run_at, stricter) AS (
    VALUES (TIMESTAMP '2025-01-01', false), (TIMESTAMP '2025-01-02', true)),
checks(step, check_name, layer, tables) AS (VALUES
    (1, 'null_id', 'BRONZE', NULL), (2, 'duplicate', 'BRONZE', NULL),
    (3, 'required', 'SILVER', NULL), (4, 'email', 'SILVER', ['customers']),
    (5, 'positive', 'SILVER', ['products', 'order_items']), (6, 'future_date', 'SILVER', ['orders']),
    (7, 'parent', 'SILVER', ['orders', 'order_items'])),
seen AS (
    SELECT *, record_id IS NOT NULL AND row_number() OVER (
        PARTITION BY run_at, source_table, record_id IS NULL,
            if(stricter AND source_table = 'order_items', [order_id, product_id], [record_id])
        ORDER BY arrival_no) = 1 AS kept
    FROM landed, runs),
stopped AS (
    SELECT run_at, source_table, CASE
        WHEN record_id IS NULL THEN 1
        WHEN NOT kept THEN 2
        WHEN CASE source_table
            WHEN 'customers' THEN email IS NULL
            WHEN 'categories' THEN category_name IS NULL
            WHEN 'products' THEN product_name IS NULL
            WHEN 'orders' THEN customer_id IS NULL
            ELSE order_id IS NULL OR product_id IS NULL END THEN 3
        WHEN NOT regexp_full_match(email, '[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+\n?')
            THEN 4
        WHEN price <= 0 OR quantity <= 0 OR stricter AND total_amount <= 0 THEN 5
        WHEN order_date > run_at THEN 6
        WHEN source_table = 'orders'
            AND customer_id NOT IN (SELECT customer_id FROM bronze_customers) THEN 7
        WHEN source_table = 'order_items'
            AND order_id NOT IN (SELECT order_id FROM bronze_orders) THEN 7
        ELSE 8 END AS stopped_at
    FROM seen)
SELECT run_at, source_table, check_name, layer,
    count(*) FILTER (stopped_at >= step) AS rows_in,
    count(*) FILTER (stopped_at = step) AS rows_rejected,
    rows_in - rows_rejected AS rows_out, rows_rejected = 0 AS passed
FROM (FROM runs, source_tables)
JOIN checks ON coalesce(list_contains(tables, source_table), true)
    OR stricter AND source_table = 'orders' AND check_name = 'positive'
LEFT JOIN stopped USING (run_at, source_table)
GROUP BY run_at, source_table, check_name, layer
