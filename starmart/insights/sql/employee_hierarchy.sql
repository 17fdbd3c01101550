-- Walking down from the ends of all chains never enters a cycle.
WITH RECURSIVE chains AS (
    SELECT employee_id, if(reports_to IS NULL, 'rooted', 'broken') AS status,
        employee_id AS top_id, 0 AS chain_depth
    FROM employees
    WHERE reports_to IS NULL OR reports_to NOT IN (SELECT employee_id FROM employees)
    UNION ALL
    SELECT e.employee_id, status, top_id, chain_depth + 1
    FROM employees e JOIN chains c ON e.reports_to = c.employee_id
)
SELECT employee_id, coalesce(status, 'cyclic') AS chain_status, top_id, chain_depth
FROM employees LEFT JOIN chains USING (employee_id)
