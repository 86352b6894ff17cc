WITH saved AS (SELECT table_name, max(watermark) AS old_watermark FROM load_watermarks GROUP BY 1),
loaded AS (SELECT unnest(['orders', 'order_items']) AS table_name, TIMESTAMP '2025-01-01' AS run_at)
SELECT table_name, old_watermark, coalesce(run_at, old_watermark) AS new_watermark,
    CASE WHEN run_at IS NOT NULL THEN (
        SELECT count(*) FROM landed
        WHERE source_table = table_name AND (old_watermark IS NULL OR updated_at > old_watermark))
    END AS landed_rows
FROM (FROM saved FULL JOIN loaded USING (table_name))
