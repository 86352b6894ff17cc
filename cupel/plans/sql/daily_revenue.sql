FROM gold_daily_revenue ORDER BY order_day NULLS FIRST
