WITH buyers AS (
    SELECT customer_id, (DATE '2025-01-01' - max(order_date)::DATE)::INT AS recency_days,
        count(*) AS frequency, coalesce(sum(total_amount), 0) AS monetary
    FROM silver_orders SEMI JOIN silver_customers USING (customer_id)
    WHERE order_date IS NOT NULL GROUP BY customer_id)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
