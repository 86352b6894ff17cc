SELECT order_id, total_amount, count(order_item_id) AS line_count, sum(line_total) AS lines_total,
    count(*) FILTER (line_total <> quantity * price::DECIMAL(38, 2)) AS miscalculated_lines,
    total_amount - lines_total AS difference,
    CASE WHEN line_count = 0 THEN 'no_lines' WHEN difference IS NULL THEN 'unknown'
        WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS verdict
FROM silver_orders LEFT JOIN silver_order_items USING (order_id)
GROUP BY order_id, total_amount
