WITH saved AS (
    SELECT table_name AS source_table, max(watermark) AS watermark FROM load_watermarks GROUP BY 1)
SELECT source_table, arrival_no, record_id, updated_at, TIMESTAMP '2025-01-01' AS new_watermark
FROM landed LEFT JOIN saved USING (source_table)
WHERE watermark IS NULL OR updated_at > watermark
