FROM gold_product_sales
