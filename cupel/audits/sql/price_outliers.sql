WITH priced AS (FROM silver_order_items WHERE price IS NOT NULL),
medians AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_id)
SELECT order_item_id, product_id, price, median_price,
    CASE WHEN price > 10 * median_price::DECIMAL(28, 2) THEN 'high'
        WHEN 10 * price::DECIMAL(28, 2) < median_price THEN 'low' END AS direction
FROM priced JOIN medians USING (product_id)
WHERE direction IS NOT NULL
