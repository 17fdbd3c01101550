WITH summed AS (
    SELECT invoice_id, total, count(invoice_line_id) AS line_count,
        coalesce(sum(quantity * unit_price), 0)::DECIMAL(20, 2) AS line_total
    FROM invoices LEFT JOIN lines USING (invoice_id)
    GROUP BY ALL
)
SELECT invoice_id,
    CASE WHEN line_count = 0 THEN 'no_lines' WHEN total IS NULL THEN 'no_total'
        WHEN total != line_total THEN 'mismatch' END AS finding,
    total AS billed_total, line_count, line_total,
    (total - line_total)::DECIMAL(20, 2) AS difference
FROM summed
WHERE finding IS NOT NULL
