WITH loads AS (
    SELECT source_table, landed_at, count(*) AS landed_rows,
        count(*) - count(record_id) AS null_id_rows,
        count(bronze_reason) - null_id_rows AS duplicate_rows,
        count(silver_reason) AS silver_rejected,
        count(*) - count(bronze_reason) - count(silver_reason) AS accepted
    FROM judged GROUP BY source_table, landed_at)
SELECT *, (landed_rows - accepted) / landed_rows AS reject_rate,
    sum(landed_rows - accepted) OVER earlier / sum(landed_rows) OVER earlier AS prior_rate,
    coalesce(2 * (landed_rows - accepted) * sum(landed_rows) OVER earlier
        > 3 * landed_rows * sum(landed_rows - accepted) OVER earlier, false) AS alert
FROM loads
WINDOW earlier AS (
    PARTITION BY source_table ORDER BY landed_at ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
