SELECT album_title, sum(quantity)::BIGINT AS quantity_sold, sum(amount)::DECIMAL(20, 2) AS revenue
FROM sales
WHERE sale_year = 2023 AND album_id IS NOT NULL
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, album_title
