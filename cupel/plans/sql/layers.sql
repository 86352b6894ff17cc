-- The named subqueries that every other statement may use: bronze_*, checked_* (bronze with its
-- silver reason), silver_*, the five marts, and all tables' rows together as landed and judged.
bronze_customers AS (
    FROM raw_customers WHERE customer_id IS NOT NULL
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY customer_id)),
bronze_categories AS (
    FROM raw_categories WHERE category_id IS NOT NULL
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY category_id)),
bronze_products AS (
    FROM raw_products WHERE product_id IS NOT NULL
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY product_id)),
bronze_orders AS (
    FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY order_id)),
bronze_order_items AS (
    FROM raw_order_items WHERE order_item_id IS NOT NULL
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY order_item_id)),

checked_customers AS (
    SELECT *, CASE
        WHEN email IS NULL THEN $$NULL value in required fields ['customer_id', 'email']$$
        WHEN NOT regexp_full_match(email, '[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+\n?')
            THEN 'Invalid email format'
        END AS quarantine_reason
    FROM bronze_customers),
checked_categories AS (
    SELECT *, CASE
        WHEN category_name IS NULL
            THEN $$NULL value in required fields ['category_id', 'category_name']$$
        END AS quarantine_reason
    FROM bronze_categories),
checked_products AS (
    SELECT *, CASE
        WHEN product_name IS NULL
            THEN $$NULL value in required fields ['product_id', 'product_name']$$
        WHEN price <= 0 THEN $$Non-positive value in ['price']$$
        END AS quarantine_reason
    FROM bronze_products),
checked_orders AS (
    SELECT *, CASE
        WHEN customer_id IS NULL THEN $$NULL value in required fields ['order_id', 'customer_id']$$
        WHEN order_date > TIMESTAMP '2025-01-01' THEN $$Future date in ['order_date']$$
        WHEN customer_id NOT IN (SELECT customer_id FROM bronze_customers)
            THEN 'customer_id not found in customer_id'
        END AS quarantine_reason
    FROM bronze_orders),
checked_order_items AS (
    SELECT *, CASE
        WHEN order_id IS NULL OR product_id IS NULL
            THEN $$NULL value in required fields ['order_item_id', 'order_id', 'product_id']$$
        WHEN quantity <= 0 OR price <= 0 THEN $$Non-positive value in ['quantity', 'price']$$
        WHEN order_id NOT IN (SELECT order_id FROM bronze_orders)
            THEN 'order_id not found in order_id'
        END AS quarantine_reason
    FROM bronze_order_items),

silver_customers AS (FROM checked_customers WHERE quarantine_reason IS NULL),
silver_categories AS (FROM checked_categories WHERE quarantine_reason IS NULL),
silver_products AS (FROM checked_products WHERE quarantine_reason IS NULL),
silver_orders AS (FROM checked_orders WHERE quarantine_reason IS NULL),
silver_order_items AS (FROM checked_order_items WHERE quarantine_reason IS NULL),

current_orders AS (
    FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, arrival_no DESC) = 1),

gold_customer_revenue AS (
    SELECT customer_id, first_name, last_name, email, country, city,
        count(order_id) AS total_orders, sum(total_amount) AS total_revenue,
        avg(total_amount) AS avg_order_value, max(order_date) AS last_order_date
    FROM silver_customers LEFT JOIN silver_orders USING (customer_id) GROUP BY ALL),
gold_product_sales AS (
    SELECT product_id, product_name, product.price AS unit_price, stock_qty,
        count(order_item_id) AS times_ordered, sum(quantity)::BIGINT AS total_units_sold,
        sum(line_total) AS total_revenue
    FROM silver_products product LEFT JOIN silver_order_items USING (product_id) GROUP BY ALL),
gold_daily_revenue AS (
    SELECT order_date::DATE AS order_day, count(*) AS total_orders,
        sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value
    FROM silver_orders GROUP BY ALL),
gold_orders_by_status AS (
    SELECT status, count(*) AS total_orders,
        sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value
    FROM silver_orders GROUP BY ALL),
gold_category_performance AS (
    SELECT category_id, category_name, count(order_item_id) AS total_orders,
        sum(quantity)::BIGINT AS total_units_sold, sum(line_total) AS total_revenue
    FROM silver_order_items
    JOIN silver_products USING (product_id)
    RIGHT JOIN silver_categories USING (category_id)
    GROUP BY ALL),

landed AS (
    SELECT *, 'customers' AS source_table, 'customer_id' AS id_column, customer_id AS record_id
    FROM raw_customers
    UNION ALL BY NAME
    SELECT *, 'categories' AS source_table, 'category_id' AS id_column, category_id AS record_id
    FROM raw_categories
    UNION ALL BY NAME
    SELECT *, 'products' AS source_table, 'product_id' AS id_column, product_id AS record_id
    FROM raw_products
    UNION ALL BY NAME
    SELECT *, 'orders' AS source_table, 'order_id' AS id_column, order_id AS record_id
    FROM raw_orders
    UNION ALL BY NAME
    SELECT *, 'order_items' AS source_table, 'order_item_id' AS id_column,
        order_item_id AS record_id
    FROM raw_order_items),
silver_reasons AS (
    SELECT 'customers' AS source_table, arrival_no, quarantine_reason AS silver_reason
    FROM checked_customers
    UNION ALL SELECT 'categories', arrival_no, quarantine_reason FROM checked_categories
    UNION ALL SELECT 'products', arrival_no, quarantine_reason FROM checked_products
    UNION ALL SELECT 'orders', arrival_no, quarantine_reason FROM checked_orders
    UNION ALL SELECT 'order_items', arrival_no, quarantine_reason FROM checked_order_items),
judged AS (
    SELECT landed.*, silver_reason, CASE
        WHEN record_id IS NULL THEN 'NULL value in ' || id_column
        WHEN kept.arrival_no IS NULL THEN $$DUPLICATE on ['$$ || id_column || $$']$$
        END AS bronze_reason
    FROM landed LEFT JOIN silver_reasons kept USING (source_table, arrival_no)),
source_tables AS (
    SELECT unnest(['customers', 'categories', 'products', 'orders', 'order_items']) AS source_table)
