WITH compared AS (
    SELECT customer_id,
        CASE WHEN a.customer_id IS NULL THEN 'new' WHEN b.customer_id IS NULL THEN 'deleted'
            ELSE 'changed' END AS drift,
        concat_ws(',',
            CASE WHEN a.first_name IS DISTINCT FROM b.first_name THEN 'first_name' END,
            CASE WHEN a.last_name IS DISTINCT FROM b.last_name THEN 'last_name' END,
            CASE WHEN a.company IS DISTINCT FROM b.company THEN 'company' END,
            CASE WHEN a.address IS DISTINCT FROM b.address THEN 'address' END,
            CASE WHEN a.city IS DISTINCT FROM b.city THEN 'city' END,
            CASE WHEN a.state_name IS DISTINCT FROM b.state_name THEN 'state_name' END,
            CASE WHEN a.country IS DISTINCT FROM b.country THEN 'country' END,
            CASE WHEN a.postal_code IS DISTINCT FROM b.postal_code THEN 'postal_code' END
        ) AS differing
    FROM customers a FULL JOIN later_customers b USING (customer_id)
)
SELECT customer_id, drift, CASE WHEN drift = 'changed' THEN differing END AS changed_columns
FROM compared
WHERE drift != 'changed' OR differing != ''
