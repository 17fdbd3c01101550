WITH assigned AS (
    SELECT support_rep_id AS employee_id, count(*) AS accounts FROM customers GROUP BY ALL
), sold AS (
    SELECT employee_id, count(DISTINCT customer_id) AS buying, sum(amount) AS amount
    FROM sales WHERE sale_year = 2023 GROUP BY ALL
)
SELECT employee_id, first_name, last_name, coalesce(accounts, 0) AS customers_assigned,
    coalesce(buying, 0) AS buyers, coalesce(amount, 0)::DECIMAL(20, 2) AS revenue,
    rank() OVER (ORDER BY coalesce(amount, 0) DESC) AS revenue_rank
FROM employees LEFT JOIN assigned USING (employee_id) LEFT JOIN sold USING (employee_id)
