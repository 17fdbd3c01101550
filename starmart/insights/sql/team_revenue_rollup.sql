WITH RECURSIVE teams AS (
    SELECT employee_id AS head, employee_id AS member FROM employees
    UNION
    SELECT head, employee_id FROM teams JOIN employees ON reports_to = member
), earned AS (
    SELECT employee_id AS member, sum(amount) AS amount FROM sales GROUP BY ALL
)
SELECT head AS employee_id,
    coalesce(sum(amount) FILTER (member = head), 0)::DECIMAL(20, 2) AS own_revenue,
    count(*) AS team_size, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS team_revenue
FROM teams LEFT JOIN earned USING (member)
GROUP BY head
