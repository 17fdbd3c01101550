SELECT album_key, sum(amount)::DECIMAL(20, 2) AS total_sales, count(*) AS line_count
FROM sales
GROUP BY ALL
