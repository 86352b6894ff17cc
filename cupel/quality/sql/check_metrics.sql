WITH checks(step, check_name, layer, reason_like, tables) AS (VALUES
    (1, 'null_id', 'BRONZE', 'NULL value in %id', NULL),
    (2, 'duplicate', 'BRONZE', 'DUPLICATE%', NULL),
    (3, 'required', 'SILVER', 'NULL value in required%', NULL),
    (4, 'email', 'SILVER', 'Invalid email%', ['customers']),
    (5, 'positive', 'SILVER', 'Non-positive%', ['products', 'order_items']),
    (6, 'future_date', 'SILVER', 'Future date%', ['orders']),
    (7, 'parent', 'SILVER', '% not found in %', ['orders', 'order_items'])),
stopped AS (
    SELECT source_table, coalesce(step, 8) AS stopped_at
    FROM judged LEFT JOIN checks ON coalesce(bronze_reason, silver_reason) LIKE reason_like)
SELECT source_table, check_name, layer,
    count(*) FILTER (stopped_at >= step) AS rows_in,
    count(*) FILTER (stopped_at = step) AS rows_rejected,
    rows_in - rows_rejected AS rows_out, rows_rejected = 0 AS passed
FROM source_tables
JOIN checks ON coalesce(list_contains(tables, source_table), true)
LEFT JOIN stopped USING (source_table)
GROUP BY source_table, check_name, layer
