SELECT order_date::DATE AS order_day, count(*) AS total_orders,
    sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value
FROM current_orders
WHERE customer_id IN (SELECT customer_id FROM raw_customers)
    AND coalesce(order_date <= TIMESTAMP '2025-01-01', true)
GROUP BY ALL
