WITH firsts AS (
    SELECT *, date_trunc('quarter', landed_at)::DATE AS held_in
    FROM raw_order_items WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY held_in, arrival_no) = 1),
arrivals AS (
    SELECT order_id, date_trunc('quarter', min(landed_at))::DATE AS released_in
    FROM raw_orders GROUP BY order_id)
SELECT order_item_id, order_id, line_total, held_in, released_in
FROM firsts LEFT JOIN arrivals USING (order_id)
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    AND coalesce(quantity > 0, true) AND coalesce(price > 0, true)
    AND coalesce(released_in > held_in, true)
