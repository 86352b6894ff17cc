SELECT status, count(*) AS total_orders, sum(total_amount) AS total_revenue
FROM current_orders GROUP BY status
