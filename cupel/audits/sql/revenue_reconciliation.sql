SELECT source_table, CASE
    WHEN record_id IS NULL THEN 'null_id'
    WHEN bronze_reason IS NOT NULL THEN 'duplicate'
    WHEN silver_reason IS NOT NULL THEN 'silver_rejected'
    WHEN source_table = 'orders' THEN if(buyer.customer_id IS NULL, 'no_customer', 'reported')
    WHEN product.product_id IS NULL THEN 'no_product'
    WHEN category.category_id IS NULL THEN 'no_category'
    ELSE 'reported' END AS outcome,
    count(*) AS row_count, sum(coalesce(total_amount, line_total)) AS amount
FROM judged
LEFT JOIN silver_customers buyer ON buyer.customer_id = judged.customer_id
LEFT JOIN silver_products product ON product.product_id = judged.product_id
LEFT JOIN silver_categories category ON category.category_id = product.category_id
WHERE source_table IN ('orders', 'order_items')
GROUP BY ALL
