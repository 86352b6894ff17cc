FROM gold_orders_by_status ORDER BY total_orders DESC, status NULLS FIRST
