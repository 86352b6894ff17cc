WITH present AS (
    SELECT source_table, bronze_reason,
        nullif(silver_reason, 'customer_id not found in customer_id') AS silver_reason
    FROM judged WHERE source_table IN ('products', 'orders', 'order_items')),
counts AS (
    SELECT source_table, count(*) - count(bronze_reason) AS in_bronze,
        in_bronze - count(silver_reason) AS in_silver
    FROM present GROUP BY source_table)
SELECT 'bronze' AS layer, source_table AS table_name, in_bronze AS row_count
FROM source_tables LEFT JOIN counts USING (source_table)
UNION ALL SELECT 'silver', source_table, in_silver FROM counts
UNION ALL SELECT 'bronze', 'quarantine', count(bronze_reason) AS n FROM present HAVING n > 0
UNION ALL SELECT 'silver', 'quarantine', count(silver_reason) AS n FROM present HAVING n > 0
