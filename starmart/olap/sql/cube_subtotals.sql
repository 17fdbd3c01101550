SELECT
    CASE grouping(sale_year, sale_quarter, sale_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS time_level,
    sale_year, sale_quarter, sale_month, genre_name,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount,
    count(*) AS line_count, count(DISTINCT customer_id) AS buyers
FROM cube_sales
GROUP BY ROLLUP (sale_year, sale_quarter, sale_month), ROLLUP (genre_name)
HAVING count(*) > 0
