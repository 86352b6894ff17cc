WITH loads AS (
    SELECT *, lag(landed_at) OVER (PARTITION BY source_table ORDER BY landed_at) AS previous_load
    FROM (SELECT DISTINCT source_table, landed_at FROM landed))
SELECT source_table, landed_at, previous_load, count(*) AS landed_rows,
    count(*) FILTER (updated_at IS NULL) AS unstamped_rows,
    count(*) FILTER (updated_at <= previous_load) AS late_rows,
    count(*) FILTER (updated_at > landed_at) AS ahead_rows,
    floor(max(epoch_us(landed_at) - epoch_us(updated_at)) * 0.000001)::BIGINT AS max_lag_seconds
FROM landed JOIN loads USING (source_table, landed_at)
GROUP BY source_table, landed_at, previous_load
