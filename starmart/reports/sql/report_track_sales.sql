SELECT track_name, sum(quantity)::BIGINT AS quantity_sold, sum(amount)::DECIMAL(20, 2) AS revenue
FROM sales
WHERE sale_year = 2023
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, track_name
