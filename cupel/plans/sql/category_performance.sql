FROM gold_category_performance ORDER BY total_revenue DESC NULLS LAST, category_id
