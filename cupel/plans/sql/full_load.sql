SELECT source_table, count(arrival_no) AS row_count, count(DISTINCT record_id) AS distinct_ids,
    max(updated_at) AS max_updated_at, TIMESTAMP '2025-01-01' AS watermark
FROM source_tables LEFT JOIN landed USING (source_table)
GROUP BY source_table
