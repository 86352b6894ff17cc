WITH spending AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS order_month,
        coalesce(sum(total_amount), 0) AS spent
    FROM silver_orders WHERE order_date IS NOT NULL GROUP BY ALL),
month_before AS (
    SELECT customer_id, (order_month + INTERVAL 1 MONTH)::DATE AS order_month, spent AS earlier
    FROM spending),
compared AS (
    SELECT *, order_month = min(order_month) OVER (PARTITION BY customer_id) AS is_first,
        order_month = DATE '2025-01-01' AS is_open
    FROM (FROM spending FULL JOIN month_before USING (customer_id, order_month)))
SELECT order_month, is_open,
    coalesce(sum(earlier), 0) AS prior_revenue,
    coalesce(sum(spent) FILTER (is_first), 0) AS from_new,
    coalesce(sum(spent) FILTER (earlier IS NULL AND NOT is_first), 0) AS from_returning,
    coalesce(sum(spent - earlier) FILTER (spent > earlier), 0) AS from_growing,
    coalesce(sum(spent - earlier) FILTER (spent < earlier AND NOT is_open), 0) AS from_shrinking,
    coalesce(sum(-earlier) FILTER (spent IS NULL AND NOT is_open), 0) AS from_lapsed,
    coalesce(sum(spent), 0) - prior_revenue - from_new - from_returning - from_growing
        - from_shrinking - from_lapsed AS undecided,
    coalesce(sum(spent), 0) AS revenue
FROM compared WHERE order_month <= DATE '2025-01-01' GROUP BY order_month, is_open
