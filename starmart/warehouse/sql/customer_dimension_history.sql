WITH earlier AS (
    SELECT * EXCLUDE (phone, fax, email, support_rep_id, customer_key) FROM customers
), later AS (
    SELECT * EXCLUDE (phone, fax, email, support_rep_id) FROM later_customers
), versions AS (
    SELECT *, DATE '2025-01-01' AS valid_from, DATE '2025-02-01' AS valid_to
    FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT *, DATE '2025-01-01', NULL FROM (FROM earlier INTERSECT FROM later)
    UNION ALL SELECT *, DATE '2025-02-01', NULL FROM (FROM later EXCEPT FROM earlier)
)
SELECT customer_id, valid_from, valid_to, valid_to IS NULL AS is_current,
    * EXCLUDE (customer_id, valid_from, valid_to)
FROM versions
