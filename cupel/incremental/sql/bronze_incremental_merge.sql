WITH delivered_rows AS (
    SELECT *, date_trunc('quarter', landed_at)::DATE AS quarter_start FROM raw_order_items),
outcomes AS (
    SELECT quarter_start, line_total, CASE
        WHEN order_item_id IS NULL THEN 'null_id'
        WHEN quarter_start > min(quarter_start) OVER (PARTITION BY order_item_id) THEN 'stored'
        WHEN arrival_no > min(arrival_no) OVER (PARTITION BY order_item_id, quarter_start)
            THEN 'repeated'
        ELSE 'inserted' END AS outcome
    FROM delivered_rows),
deliveries AS (
    SELECT quarter_start, count(*) AS delivered,
        count(*) FILTER (outcome = 'null_id') AS null_ids,
        count(*) FILTER (outcome = 'stored') AS already_stored,
        count(*) FILTER (outcome = 'repeated') AS repeated,
        count(*) FILTER (outcome = 'inserted') AS inserted,
        sum(line_total) FILTER (outcome = 'inserted') AS added
    FROM outcomes GROUP BY quarter_start)
SELECT * EXCLUDE (added), (sum(inserted) OVER (ORDER BY quarter_start))::BIGINT AS table_rows,
    sum(added) OVER (ORDER BY quarter_start) AS table_line_total
FROM deliveries
