WITH versions AS (
    SELECT product_id, price AS list_price, updated_at AS listed_at
    FROM raw_products WHERE updated_at IS NOT NULL
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY product_id, updated_at)),
lines AS (
    SELECT order_item_id, product_id, order_date, price
    FROM silver_order_items JOIN silver_orders USING (order_id) WHERE order_date IS NOT NULL)
SELECT lines.*, list_price, listed_at, list_price::DECIMAL(28, 2) - price AS discount
FROM lines ASOF LEFT JOIN versions
    ON lines.product_id = versions.product_id AND order_date >= listed_at
