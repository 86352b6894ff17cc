WITH placed AS (
    SELECT coalesce(total_amount, line_total) AS amount, unnest([
        {layer: 'landing', table_name: source_table},
        {layer: 'bronze', table_name: if(bronze_reason IS NULL, source_table, 'quarantine')},
        {layer: if(bronze_reason IS NULL, 'silver', NULL),
         table_name: if(silver_reason IS NULL, source_table, 'quarantine')}], recursive := true)
    FROM judged),
listed AS (
    SELECT unnest(['landing', 'bronze', 'silver']) AS layer, source_table AS table_name
    FROM source_tables
    UNION ALL SELECT unnest(['bronze', 'silver']), 'quarantine')
SELECT layer, table_name, count(placed.layer) AS row_count,
    sum(amount) FILTER (table_name <> 'quarantine') AS amount
FROM listed LEFT JOIN placed USING (layer, table_name) GROUP BY layer, table_name
UNION ALL SELECT 'gold', 'customer_revenue', count(*), sum(total_revenue) FROM gold_customer_revenue
UNION ALL SELECT 'gold', 'product_sales', count(*), sum(total_revenue) FROM gold_product_sales
UNION ALL SELECT 'gold', 'daily_revenue', count(*), sum(total_revenue) FROM gold_daily_revenue
UNION ALL SELECT 'gold', 'orders_by_status', count(*), sum(total_revenue) FROM gold_orders_by_status
UNION ALL
SELECT 'gold', 'category_performance', count(*), sum(total_revenue) FROM gold_category_performance
