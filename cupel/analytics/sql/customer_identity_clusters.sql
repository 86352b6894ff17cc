WITH RECURSIVE tidy AS (
    SELECT customer_id, nullif(translate(trim(COLUMNS('.*_name|email|country|city'), ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS "\0"
    FROM bronze_customers),
links AS (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM tidy a JOIN tidy b USING (email) WHERE contains(email, '@')
    UNION
    SELECT a.customer_id, b.customer_id
    FROM tidy a JOIN tidy b USING (first_name, last_name, country, city)),
reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM tidy
    UNION SELECT customer_id, there FROM reach JOIN links ON other = here)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1
