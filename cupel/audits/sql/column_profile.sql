WITH cells AS (
    FROM (SELECT source_table, COLUMNS(* EXCLUDE (source_table))::VARCHAR FROM landed)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_table))))),
histogram AS (SELECT source_table, column_name, cell, count(*) AS copies FROM cells GROUP BY ALL),
listed AS (
    SELECT 'customers' AS source_table, column_name, column_type FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'categories', column_name, column_type FROM (DESCRIBE raw_categories)
    UNION ALL SELECT 'products', column_name, column_type FROM (DESCRIBE raw_products)
    UNION ALL SELECT 'orders', column_name, column_type FROM (DESCRIBE raw_orders)
    UNION ALL SELECT 'order_items', column_name, column_type FROM (DESCRIBE raw_order_items))
SELECT source_table, column_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_count,
    CASE WHEN column_type = 'VARCHAR'
        THEN coalesce(sum(copies) FILTER (trim(cell, ' ') = ''), 0)::BIGINT END AS blank_count,
    CASE WHEN column_type = 'VARCHAR' THEN max(length(cell))::INT END AS max_length
FROM listed LEFT JOIN histogram USING (source_table, column_name)
WHERE column_name NOT IN ('arrival_no', 'landed_at')
GROUP BY source_table, column_name, column_type
