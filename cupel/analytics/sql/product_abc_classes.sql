WITH ranked AS (
    SELECT product_id, total_revenue AS revenue, row_number() OVER best_first AS revenue_rank,
        sum(total_revenue) OVER best_first AS so_far, sum(total_revenue) OVER () AS total
    FROM gold_product_sales WHERE total_revenue > 0
    WINDOW best_first AS (ORDER BY total_revenue DESC, product_id))
SELECT product_id, revenue, revenue_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN 100 * (so_far - revenue) < 80 * total THEN 'A'
        WHEN 100 * (so_far - revenue) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
