WITH monthly AS (
    SELECT genre_name, date_trunc('month', sale_date)::DATE AS month_start,
        coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM sales
    WHERE genre_name IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
    (sum(m.revenue) OVER (
        PARTITION BY m.genre_name, year(m.month_start) ORDER BY m.month_start
    ))::DECIMAL(20, 2) AS year_to_date,
    p.revenue AS prior_year_revenue,
    CASE WHEN p.revenue > 0 THEN m.revenue::DOUBLE / p.revenue::DOUBLE - 1 END AS growth
FROM monthly m
LEFT JOIN monthly p
    ON p.genre_name = m.genre_name AND p.month_start = m.month_start - INTERVAL 12 MONTH
