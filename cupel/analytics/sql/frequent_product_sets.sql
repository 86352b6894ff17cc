WITH RECURSIVE contents AS (SELECT DISTINCT order_id, product_id FROM silver_order_items),
total AS (SELECT count(DISTINCT order_id) AS all_baskets FROM contents),
occurrences(order_id, product_ids) AS (
    SELECT order_id, [product_id] FROM contents
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM occurrences JOIN contents USING (order_id)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id)
        >= (SELECT greatest(all_baskets / 1000, 5) FROM total))
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS baskets,
    count(*) / (FROM total) AS support
FROM occurrences WHERE len(product_ids) >= 2 GROUP BY product_ids
