SELECT sale_year, sale_quarter, sale_month, sale_day,
    (SELECT count(DISTINCT (genre_name, media_type_name, artist_name)) FROM cube_sales)
        AS column_count,
    count(DISTINCT (genre_name, media_type_name, artist_name)) AS filled_cells,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
FROM cube_sales
GROUP BY 1, 2, 3, 4
