SELECT sale_year, sale_quarter, sale_month, sale_day, genre_name, media_type_name, artist_name,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
FROM cube_sales
GROUP BY ALL
