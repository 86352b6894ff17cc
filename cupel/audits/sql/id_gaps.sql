WITH ids AS (
    SELECT *, lead(record_id) OVER (PARTITION BY source_table ORDER BY record_id) AS next_id
    FROM (SELECT DISTINCT source_table, record_id FROM landed WHERE record_id IS NOT NULL))
SELECT source_table, record_id + 1 AS first_missing, next_id - 1 AS last_missing,
    (next_id::HUGEINT - record_id - 1)::DECIMAL(20, 0) AS missing_ids
FROM ids WHERE next_id::HUGEINT - record_id > 1
