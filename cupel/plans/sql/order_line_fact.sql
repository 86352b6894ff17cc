SELECT order_item_id, order_id, product_id, quantity, line_total, order_date, status, customer_id,
    date_trunc('month', order_date)::DATE AS order_month, country, product_name, category_id,
    category_name
FROM silver_order_items
LEFT JOIN silver_orders USING (order_id)
LEFT JOIN silver_customers USING (customer_id)
LEFT JOIN silver_products USING (product_id)
LEFT JOIN silver_categories USING (category_id)
