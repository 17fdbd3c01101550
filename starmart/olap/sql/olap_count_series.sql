SELECT employee_key, count(*) AS line_count, count(DISTINCT customer_id) AS group_count
FROM sales
WHERE quantity > 1
GROUP BY ALL
