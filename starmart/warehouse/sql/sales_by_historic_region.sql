-- The first extract holds from 2020 on, and the later one from 2023 on.
SELECT year(i.invoice_date)::INT AS sale_year,
    CASE WHEN year(i.invoice_date) >= 2023 THEN later.country
        WHEN year(i.invoice_date) >= 2020 THEN early.country END AS region,
    count(*) AS line_count,
    coalesce(sum(l.quantity * l.unit_price), 0)::DECIMAL(20, 2) AS total_amount
FROM lines l
JOIN invoices i ON i.invoice_id = l.invoice_id
JOIN tracks t ON t.track_id = l.track_id
LEFT JOIN customers early ON early.customer_id = i.customer_id
LEFT JOIN later_customers later ON later.customer_id = i.customer_id
WHERE coalesce(early.customer_id, later.customer_id) IS NOT NULL
GROUP BY 1, 2
