SELECT country AS region, count(DISTINCT customer_id) AS number_of_customers,
    sum(amount)::DECIMAL(20, 2) AS total_spending,
    sum(amount)::DOUBLE / count(amount) AS average_order_value
FROM sales
GROUP BY ALL
ORDER BY total_spending DESC NULLS LAST, region
