WITH order_values AS (
    SELECT invoice_id, country AS region, sale_year, coalesce(sum(amount), 0) AS amount
    FROM sales
    GROUP BY ALL
)
SELECT region, sale_year, count(*) AS order_count, sum(amount)::DOUBLE / count(*) AS mean_value,
    median(amount::DECIMAL(18, 3))::DOUBLE AS median_value,
    max(amount)::DECIMAL(20, 2) AS largest_value
FROM order_values
GROUP BY ALL
