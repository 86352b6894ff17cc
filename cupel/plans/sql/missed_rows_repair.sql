SELECT source_table, arrival_no, record_id, updated_at FROM landed
WHERE landed_at > TIMESTAMP '2024-07-01'
    AND (updated_at IS NULL OR updated_at <= TIMESTAMP '2024-07-01')
