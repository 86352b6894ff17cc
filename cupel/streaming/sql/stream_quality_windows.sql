WITH spread AS (
    SELECT coalesce(updated_at, landed_at)::DATE - unnest(range(7))::INT AS window_start,
        order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL AS missing,
        coalesce(quantity <= 0 OR price <= 0, false) AS non_positive
    FROM raw_order_items)
SELECT window_start, count(*) AS row_count, count(*) FILTER (missing) AS missing_rows,
    count(*) FILTER (non_positive) AS non_positive_rows,
    count(*) FILTER (missing OR non_positive) / count(*) AS defect_rate
FROM spread GROUP BY window_start
