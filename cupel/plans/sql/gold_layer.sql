SELECT 'customer_revenue' AS mart, count(*) AS row_count,
    coalesce(sum(total_orders), 0)::BIGINT AS counted, sum(total_revenue) AS total_revenue
FROM gold_customer_revenue
UNION ALL
SELECT 'product_sales', count(*), coalesce(sum(times_ordered), 0)::BIGINT, sum(total_revenue)
FROM gold_product_sales
UNION ALL
SELECT 'daily_revenue', count(*), coalesce(sum(total_orders), 0)::BIGINT, sum(total_revenue)
FROM gold_daily_revenue
UNION ALL
SELECT 'orders_by_status', count(*), coalesce(sum(total_orders), 0)::BIGINT, sum(total_revenue)
FROM gold_orders_by_status
UNION ALL
SELECT 'category_performance', count(*), coalesce(sum(total_orders), 0)::BIGINT, sum(total_revenue)
FROM gold_category_performance
