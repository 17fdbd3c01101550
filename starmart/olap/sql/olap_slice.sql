SELECT sale_quarter, sale_month, sale_day,
    coalesce(sum(amount) FILTER (genre_name = 'Rock'), 0)::DECIMAL(20, 2) AS total_amount
FROM cube_sales
WHERE sale_year = 2023 AND EXISTS (SELECT 1 FROM cube_sales WHERE genre_name = 'Rock')
GROUP BY ALL
