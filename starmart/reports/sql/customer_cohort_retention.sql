WITH past AS (
    SELECT customer_id, sale_date, amount,
        date_trunc('quarter', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS cohort_start
    FROM sales
    WHERE sale_year < 2025
), cohorts AS (
    SELECT cohort_start, count(DISTINCT customer_id) AS cohort_size FROM past GROUP BY ALL
)
SELECT cohort_start, date_diff('quarter', cohort_start, sale_date)::INT AS quarters_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM past JOIN cohorts USING (cohort_start)
GROUP BY 1, 2, 3
