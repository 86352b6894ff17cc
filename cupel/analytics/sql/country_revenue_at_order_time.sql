WITH versions AS (
    FROM raw_customers WHERE updated_at IS NOT NULL
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY customer_id, updated_at))
SELECT date_trunc('month', order_date)::DATE AS order_month, country,
    count(*) AS total_orders, sum(total_amount) AS total_revenue
FROM silver_orders placed ASOF LEFT JOIN versions
    ON placed.customer_id = versions.customer_id AND placed.order_date >= versions.updated_at
WHERE order_date IS NOT NULL GROUP BY ALL
