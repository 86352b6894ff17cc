WITH days AS (
    SELECT order_day, coalesce(total_revenue, 0) AS revenue
    FROM gold_daily_revenue WHERE order_day IS NOT NULL)
SELECT order_day, revenue,
    sum(revenue) OVER (ORDER BY order_day RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d,
    coalesce(sum(revenue) OVER (ORDER BY order_day
        RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING), 0)
        AS revenue_prior_7d,
    revenue_7d::DOUBLE / nullif(revenue_prior_7d, 0)::DOUBLE AS week_ratio,
    sum(revenue) OVER (PARTITION BY year(order_day) ORDER BY order_day) AS revenue_ytd
FROM days
