WITH gaps AS (
    SELECT *, coalesce(order_date > INTERVAL 600 SECOND + lag(order_date) OVER (
        PARTITION BY customer_id, total_amount ORDER BY order_date, order_id), true) AS starts
    FROM silver_orders WHERE order_date IS NOT NULL AND total_amount IS NOT NULL),
numbered AS (
    SELECT *, sum(starts::INT) OVER (
        PARTITION BY customer_id, total_amount ORDER BY order_date, order_id) AS series_no
    FROM gaps)
SELECT order_id, customer_id, total_amount, first_value(order_id) OVER series AS first_order_id,
    row_number() OVER series - 1 AS repeat_no
FROM numbered
WINDOW series AS (PARTITION BY customer_id, total_amount, series_no ORDER BY order_date, order_id)
QUALIFY repeat_no > 0
