SELECT *,
    CASE
        WHEN quantity <= 0 THEN 'bad_quantity'
        WHEN unit_price < 0 THEN 'bad_price'
        WHEN invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM kept_invoices)
            THEN if(invoice_id IN (SELECT invoice_id FROM invoice),
                'invoice_removed', 'invoice_absent')
        ELSE if(track_id IN (SELECT track_id FROM track), 'track_removed', 'track_absent')
    END AS reason
FROM lines ANTI JOIN kept_lines USING (invoice_line_id)
