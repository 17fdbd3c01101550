SELECT year(i.invoice_date)::INT AS sale_year,
    CASE
        WHEN i.invoice_id IS NULL THEN 'no_invoice'
        WHEN t.track_id IS NULL THEN 'no_track'
        WHEN s.invoice_line_id IS NULL THEN 'no_customer'
        WHEN s.album_id IS NULL THEN 'no_album'
        WHEN l.invoice_line_id NOT IN (SELECT invoice_line_id FROM cube_sales) THEN 'no_coordinate'
        ELSE 'in_cube'
    END AS outcome,
    count(*) AS line_count,
    coalesce(sum(l.quantity * l.unit_price), 0)::DECIMAL(20, 2) AS total_amount
FROM lines l
LEFT JOIN invoices i ON i.invoice_id = l.invoice_id
LEFT JOIN tracks t ON t.track_id = l.track_id
LEFT JOIN sales s ON s.invoice_line_id = l.invoice_line_id
GROUP BY 1, 2
