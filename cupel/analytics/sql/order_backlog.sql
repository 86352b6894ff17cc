WITH known AS (
    SELECT * REPLACE (least(updated_at, landed_at) AS updated_at)
    FROM raw_orders WHERE updated_at IS NOT NULL AND landed_at <= TIMESTAMP '2025-01-01'),
states AS (
    SELECT order_id, updated_at, translate(trim(status, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS status
    FROM known WHERE order_id IS NOT NULL AND status IS NOT NULL
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY order_id, updated_at)),
changes AS (
    FROM states
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY updated_at)),
stays AS (
    SELECT status, updated_at::DATE AS began,
        lead(updated_at::DATE) OVER (PARTITION BY order_id ORDER BY updated_at) AS ended
    FROM changes),
days AS (SELECT status, began AS status_day FROM stays UNION SELECT status, ended FROM stays)
SELECT status, status_day,
    count(*) FILTER (began = status_day) AS entered,
    count(*) FILTER (ended = status_day) AS moved_on,
    count(*) FILTER (began <= status_day AND coalesce(ended > status_day, true)) AS orders_at_close
FROM days JOIN stays USING (status) WHERE status_day IS NOT NULL GROUP BY status, status_day
