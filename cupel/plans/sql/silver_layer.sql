SELECT source_table, record_id, arrival_no, silver_reason AS quarantine_reason
FROM judged WHERE bronze_reason IS NULL
