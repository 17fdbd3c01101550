WITH cells AS (
    SELECT sale_year, sale_quarter, sale_month, sale_day, genre_name, media_type_name, artist_name,
        coalesce(sum(amount), 0) AS amount
    FROM cube_sales
    GROUP BY ALL
), chosen AS (
    SELECT 'roll_up' AS request_name, sale_year, media_type_name, amount FROM cells
    UNION ALL BY NAME
    SELECT 'dice' AS request_name, sale_quarter, genre_name, media_type_name, amount FROM cells
    WHERE sale_year = 2023 AND sale_quarter IN (1, 2) AND genre_name IN ('Rock', 'Jazz')
    UNION ALL BY NAME
    SELECT 'drill_down' AS request_name, sale_month, artist_name, amount FROM cells
    WHERE sale_year = 2023 AND genre_name = 'Rock'
)
SELECT request_name, sale_year, sale_quarter, sale_month, genre_name, media_type_name, artist_name,
    count(*) AS cell_count, sum(amount)::DECIMAL(20, 2) AS total_amount
FROM chosen
GROUP BY ALL
