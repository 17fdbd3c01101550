SELECT date_key, sale_date, sum(amount)::DECIMAL(20, 2) AS total_sales, count(*) AS line_count
FROM sales
WHERE sale_year = 2023 AND sale_quarter = 1
GROUP BY ALL
