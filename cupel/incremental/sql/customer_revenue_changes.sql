WITH old_customers AS (
    FROM raw_customers WHERE customer_id IS NOT NULL AND landed_at <= TIMESTAMP '2024-07-01'
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY customer_id)),
old_first_orders AS (
    FROM raw_orders WHERE order_id IS NOT NULL AND landed_at <= TIMESTAMP '2024-07-01'
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY order_id)
        AND coalesce(order_date <= TIMESTAMP '2025-01-01', true)),
old_mart AS (
    SELECT customer_id, first_name, last_name, email, country, city,
        count(order_id) AS total_orders, sum(total_amount) AS total_revenue,
        avg(total_amount) AS avg_order_value, max(order_date) AS last_order_date
    FROM old_customers LEFT JOIN old_first_orders USING (customer_id)
    WHERE regexp_full_match(email, '[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+\n?')
    GROUP BY ALL),
gone AS (FROM old_mart EXCEPT FROM gold_customer_revenue),
come AS (FROM gold_customer_revenue EXCEPT FROM old_mart)
SELECT customer_id,
    CASE WHEN gone.customer_id IS NULL THEN 'insert'
        WHEN come.customer_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    gone.total_orders AS old_orders, come.total_orders AS new_orders,
    gone.total_revenue AS old_revenue, come.total_revenue AS new_revenue
FROM gone FULL JOIN come USING (customer_id)
