FROM gold_daily_revenue
