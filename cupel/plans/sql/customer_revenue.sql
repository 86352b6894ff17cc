FROM gold_customer_revenue
