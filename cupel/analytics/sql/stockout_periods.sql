WITH states AS (
    SELECT product_id, updated_at, stock_qty <= 0 AS is_out FROM raw_products
    WHERE product_id IS NOT NULL AND stock_qty IS NOT NULL AND updated_at <= TIMESTAMP '2025-01-01'
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY product_id, updated_at)),
outages AS (
    SELECT product_id, updated_at, (
        SELECT min(later.updated_at) FROM states later
        WHERE later.product_id = states.product_id AND later.updated_at > states.updated_at
            AND NOT later.is_out) AS restocked_at
    FROM states WHERE is_out)
SELECT product_id, min(updated_at) AS sold_out_at, restocked_at,
    date_diff('microsecond', min(updated_at), coalesce(restocked_at, TIMESTAMP '2025-01-01'))
        / 86400e6 AS days_out
FROM outages GROUP BY product_id, restocked_at
