WITH dormant AS (
    SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL
    EXCEPT SELECT customer_id FROM landed WHERE landed_at >= TIMESTAMP '2024-01-01'),
copies AS (
    SELECT unnest([
            'landing',
            if(bronze_reason IS NULL, 'bronze', 'bronze_quarantine'),
            if(bronze_reason IS NULL, if(silver_reason IS NULL, 'silver', 'silver_quarantine'), NULL),
            if(coalesce(bronze_reason, silver_reason) IS NULL, 'gold', NULL)]) AS stored_in,
        *, EXISTS (FROM dormant WHERE customer_id = judged.customer_id) AS erased
    FROM judged WHERE source_table = 'customers')
SELECT stored_in, if(stored_in = 'gold', NULL, arrival_no) AS arrival_no, customer_id,
    if(erased, NULL, first_name) AS first_name, if(erased, NULL, last_name) AS last_name,
    if(erased, NULL, email) AS email, country, if(erased, NULL, city) AS city
FROM copies WHERE stored_in IS NOT NULL
