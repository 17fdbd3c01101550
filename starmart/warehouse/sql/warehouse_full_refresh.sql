WITH sold AS (
    SELECT customer_id, count(*) AS line_count, sum(quantity * unit_price) AS amount
    FROM lines JOIN invoices USING (invoice_id) SEMI JOIN tracks USING (track_id)
    GROUP BY ALL
)
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key, city, country,
    coalesce(line_count, 0) AS line_count, coalesce(amount, 0)::DECIMAL(20, 2) AS total_amount
FROM later_customers LEFT JOIN sold USING (customer_id)
