WITH newest AS (
    SELECT product_id, stock_qty FROM raw_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY updated_at DESC NULLS LAST, arrival_no DESC) = 1),
sold AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM silver_order_items JOIN silver_orders USING (order_id)
    WHERE order_date >= TIMESTAMP '2024-10-03' AND order_date < TIMESTAMP '2025-01-01'
    GROUP BY product_id)
SELECT product_id, stock_qty, coalesce(units, 0) AS units_90d,
    90 * if(stock_qty < 0, 0, stock_qty)::BIGINT / units AS days_of_cover
FROM newest SEMI JOIN silver_products USING (product_id) LEFT JOIN sold USING (product_id)
