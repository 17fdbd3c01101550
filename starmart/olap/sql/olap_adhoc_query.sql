SELECT genre_key, media_type_key, sum(amount)::DECIMAL(20, 2) AS total_sales,
    max(unit_price) AS top_price, count(DISTINCT customer_id) AS buyers, count(*) AS line_count
FROM sales
WHERE (quantity >= 2 OR unit_price > 1.50) AND album_id IS NOT NULL
GROUP BY ALL
