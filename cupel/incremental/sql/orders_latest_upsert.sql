SELECT order_id, customer_id, order_date, total_amount, status, updated_at, arrival_no, landed_at
FROM current_orders
