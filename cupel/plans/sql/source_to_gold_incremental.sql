WITH runs(run_no, run_at) AS (VALUES (1, TIMESTAMP '2024-07-01'), (2, TIMESTAMP '2025-01-01')),
loads AS (
    SELECT *, 1 AS load_no FROM landed WHERE landed_at <= TIMESTAMP '2024-07-01'
    UNION ALL SELECT *, 2 FROM landed WHERE updated_at > TIMESTAMP '2024-07-01'),
seen AS (
    SELECT *, record_id IS NOT NULL AND row_number() OVER (
        PARTITION BY run_no, source_table, record_id ORDER BY load_no, arrival_no) = 1 AS kept
    FROM loads JOIN runs ON load_no <= run_no),
ids AS (SELECT run_no, source_table, record_id FROM seen WHERE kept),
checked AS (
    SELECT child.*, coalesce(CASE child.source_table
        WHEN 'customers'
            THEN regexp_full_match(email, '[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+\n?')
        WHEN 'categories' THEN category_name IS NOT NULL
        WHEN 'products' THEN product_name IS NOT NULL AND coalesce(price > 0, true)
        WHEN 'orders' THEN parent.record_id IS NOT NULL AND coalesce(order_date <= run_at, true)
        ELSE parent.record_id IS NOT NULL AND product_id IS NOT NULL
            AND coalesce(quantity > 0, true) AND coalesce(price > 0, true)
        END, false) AS clean
    FROM seen child LEFT JOIN ids parent
        ON parent.run_no = child.run_no
        AND parent.source_table = if(child.source_table = 'orders', 'customers', 'orders')
        AND parent.record_id = if(child.source_table = 'orders', customer_id, order_id)
    WHERE kept),
clean_rows AS (FROM checked WHERE clean),
stored(run_no, layer, table_name) AS (
    SELECT run_no, 'landing', source_table FROM seen
    UNION ALL SELECT run_no, 'bronze', source_table FROM seen WHERE kept
    UNION ALL SELECT unnest(range(run_no, 3))::INT, 'bronze', 'quarantine' FROM seen WHERE NOT kept
    UNION ALL SELECT run_no, 'silver', if(clean, source_table, 'quarantine') FROM checked
    UNION ALL SELECT run_no, 'gold', CASE source_table
        WHEN 'customers' THEN 'customer_revenue'
        WHEN 'products' THEN 'product_sales'
        WHEN 'categories' THEN 'category_performance' END FROM clean_rows
    UNION ALL SELECT run_no, 'gold', 'daily_revenue' FROM clean_rows
        WHERE source_table = 'orders' GROUP BY run_no, order_date::DATE
    UNION ALL SELECT run_no, 'gold', 'orders_by_status' FROM clean_rows
        WHERE source_table = 'orders' GROUP BY run_no, status),
names(layer, table_name) AS (
    SELECT unnest(['landing', 'bronze', 'silver']), source_table FROM source_tables
    UNION ALL SELECT unnest(['bronze', 'silver']), 'quarantine'
    UNION ALL SELECT 'gold', unnest(['customer_revenue', 'product_sales', 'daily_revenue',
        'orders_by_status', 'category_performance'])),
listed AS (SELECT unnest([1, 2]) AS run_no, * FROM names)
SELECT run_no, layer, table_name, count(stored.layer) AS row_count
FROM listed LEFT JOIN stored USING (run_no, layer, table_name)
GROUP BY run_no, layer, table_name
