WITH states AS (
    SELECT order_id, updated_at,
        translate(trim(status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS to_status
    FROM raw_orders WHERE order_id IS NOT NULL AND status IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY order_id, updated_at)),
stays AS (
    SELECT *, lag(to_status) OVER (PARTITION BY order_id ORDER BY updated_at) AS from_status
    FROM states QUALIFY to_status IS DISTINCT FROM from_status),
moves AS (
    SELECT from_status, to_status, (epoch_us(updated_at)
        - lag(epoch_us(updated_at)) OVER (PARTITION BY order_id ORDER BY updated_at)) / 3600e6
        AS hours
    FROM stays QUALIFY hours IS NOT NULL)
SELECT from_status, to_status, count(*) AS transitions, avg(hours) AS mean_hours,
    median(hours) AS median_hours
FROM moves GROUP BY from_status, to_status
