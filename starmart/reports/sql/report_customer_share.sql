SELECT country AS region, count(DISTINCT customer_id) AS number_of_customers,
    100 * count(DISTINCT customer_id) / (SELECT count(DISTINCT customer_id) FROM sales)
        AS share_percent
FROM sales
GROUP BY country
