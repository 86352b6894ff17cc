WITH first_items AS (
    FROM raw_order_items WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY landed_at, arrival_no) = 1),
first_orders AS (
    FROM raw_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, arrival_no) = 1)
SELECT order_item_id, item.order_id, line_total, parent.order_id IS NOT NULL AS matched,
    customer_id, order_date
FROM first_items item LEFT JOIN first_orders parent
    ON item.order_id = parent.order_id
    AND parent.landed_at
        BETWEEN item.landed_at - INTERVAL 10 DAY AND item.landed_at + INTERVAL 10 DAY
