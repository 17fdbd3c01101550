SELECT sale_month, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
FROM sales
WHERE album_id IS NOT NULL AND sale_year = 2023 AND genre_name = 'Rock'
GROUP BY ALL
