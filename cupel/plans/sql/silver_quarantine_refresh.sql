SELECT * EXCLUDE (source_table, id_column, record_id, bronze_reason, silver_reason), source_table,
    silver_reason AS quarantine_reason, TIMESTAMP '2025-01-01' AS quarantined_at,
    'SILVER' AS pipeline_layer
FROM judged WHERE silver_reason IS NOT NULL
