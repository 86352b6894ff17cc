WITH repeats AS (
    SELECT order_id, count(*) AS row_count,
        count(DISTINCT (customer_id, order_date, status, total_amount, updated_at))
            AS distinct_versions
    FROM raw_orders GROUP BY order_id HAVING count(*) > 1)
SELECT order_id, row_count, distinct_versions,
    kept.status AS kept_status, newest.status AS newest_status,
    concat_ws(',',
        CASE WHEN kept.customer_id IS DISTINCT FROM newest.customer_id THEN 'customer_id' END,
        CASE WHEN kept.order_date IS DISTINCT FROM newest.order_date THEN 'order_date' END,
        CASE WHEN kept.status IS DISTINCT FROM newest.status THEN 'status' END,
        CASE WHEN kept.total_amount IS DISTINCT FROM newest.total_amount THEN 'total_amount' END
    ) AS changed_fields,
    newest.total_amount::DECIMAL(28, 2) - kept.total_amount AS amount_change
FROM repeats JOIN bronze_orders kept USING (order_id) JOIN current_orders newest USING (order_id)
