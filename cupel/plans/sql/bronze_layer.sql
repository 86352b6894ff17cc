SELECT source_table, arrival_no, record_id, bronze_reason AS quarantine_reason FROM judged
