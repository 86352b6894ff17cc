SELECT category_id, category_name,
    (row_number() OVER (PARTITION BY category_id ORDER BY total_revenue DESC, product_id))::INT
        AS revenue_rank,
    product_id, sales.product_name, total_revenue AS revenue,
    total_revenue::DOUBLE / nullif(sum(total_revenue) OVER (PARTITION BY category_id), 0)::DOUBLE
        AS category_share
FROM gold_product_sales sales
JOIN silver_products USING (product_id)
JOIN silver_categories USING (category_id)
WHERE total_revenue IS NOT NULL
QUALIFY revenue_rank <= 5
