SELECT sale_year, sale_quarter, sale_month, sale_day,
    coalesce(sum(amount) FILTER (genre_name = 'Rock'), 0)::DECIMAL(20, 2) AS rock,
    coalesce(sum(amount) FILTER (genre_name = 'Jazz'), 0)::DECIMAL(20, 2) AS jazz,
    coalesce(sum(amount) FILTER (genre_name NOT IN ('Rock', 'Jazz')), 0)::DECIMAL(20, 2)
        AS other_genres
FROM cube_sales
GROUP BY ALL
