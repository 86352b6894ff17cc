WITH tidy AS (
    SELECT customer_id, nullif(translate(trim(COLUMNS('.*_name|country|city'), ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS "\0"
    FROM bronze_customers),
people AS (SELECT customer_id, country, city, first_name || ' ' || last_name AS name FROM tidy),
pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
        if(length(a.name) >= length(b.name), a.name, b.name) AS longer,
        if(length(a.name) >= length(b.name), b.name, a.name) AS shorter
    FROM people a JOIN people b USING (country, city)
    WHERE a.customer_id < b.customer_id AND abs(length(a.name) - length(b.name)) <= 1),
-- DuckDB's own edit distance counts bytes, so every position is tried for the edit instead.
attempts AS (SELECT *, unnest(range(length(longer))) AS kept FROM pairs)
SELECT DISTINCT customer_id_a, customer_id_b, (longer <> shorter)::INT AS edit_distance
FROM attempts
WHERE left(longer, kept) = left(shorter, kept)
    AND right(longer, length(longer) - kept - 1) = right(shorter, length(longer) - kept - 1)
