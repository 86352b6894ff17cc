WITH seen AS (
    SELECT *, TIMESTAMP '2024-07-01' AS run_at FROM landed WHERE landed_at <= TIMESTAMP '2024-07-01'
    UNION ALL SELECT *, TIMESTAMP '2025-01-01' FROM landed)
SELECT * EXCLUDE (source_table, id_column, record_id, run_at), source_table,
    if(record_id IS NULL, 'NULL value in ' || id_column, $$DUPLICATE on ['$$ || id_column || $$']$$)
        AS quarantine_reason,
    run_at AS quarantined_at, 'BRONZE' AS pipeline_layer
FROM seen
QUALIFY record_id IS NULL
    OR arrival_no > min(arrival_no) OVER (PARTITION BY run_at, source_table, record_id)
