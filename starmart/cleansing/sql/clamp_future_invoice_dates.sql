SELECT * REPLACE (if(was_clamped, TIMESTAMP '2025-01-01', invoice_date) AS invoice_date)
FROM (SELECT *, (invoice_date > TIMESTAMP '2025-01-01') IS TRUE AS was_clamped FROM invoice)
