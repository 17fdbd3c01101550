SELECT (row_number() OVER (ORDER BY sum(amount) DESC NULLS LAST, track_name))::INT AS sales_rank,
    track_name, sum(quantity)::BIGINT AS quantity_sold, sum(amount)::DECIMAL(20, 2) AS revenue
FROM sales
WHERE sale_year = 2023
GROUP BY track_name
QUALIFY sales_rank <= 20
