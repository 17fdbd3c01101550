SELECT genre_name, sale_quarter, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
FROM sales
WHERE album_id IS NOT NULL AND sale_year = 2023 AND sale_quarter IN (1, 2)
    AND genre_name IN ('Rock', 'Jazz')
GROUP BY ALL
