WITH states AS (
    SELECT *, [first_name, last_name, email, country, city] AS details
    FROM raw_customers WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY customer_id, updated_at)),
openings AS (
    FROM states
    QUALIFY details IS DISTINCT FROM lag(details) OVER (
        PARTITION BY customer_id ORDER BY updated_at))
SELECT customer_id, (row_number() OVER in_turn)::INT AS version_no,
    first_name, last_name, email, country, city, updated_at AS valid_from,
    lead(updated_at) OVER in_turn AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW in_turn AS (PARTITION BY customer_id ORDER BY updated_at)
