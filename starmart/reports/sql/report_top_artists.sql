SELECT sale_year,
    (row_number() OVER (
        PARTITION BY sale_year ORDER BY sum(quantity) DESC NULLS LAST, artist_name
    ))::INT AS sales_rank,
    artist_name, sum(quantity)::BIGINT AS quantity_sold, sum(amount)::DECIMAL(20, 2) AS revenue
FROM sales
WHERE sale_year IS NOT NULL AND artist_id IS NOT NULL
GROUP BY sale_year, artist_name
QUALIFY sales_rank <= 20
