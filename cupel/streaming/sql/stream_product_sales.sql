SELECT product_id, product_name, times_ordered, total_units_sold, total_revenue
FROM gold_product_sales
