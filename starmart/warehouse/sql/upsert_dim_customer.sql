WITH merged AS (
    SELECT b.*, a.customer_key,
        if([a.first_name, a.last_name, a.company, a.address,
            a.city, a.state_name, a.country, a.postal_code]
            IS DISTINCT FROM [b.first_name, b.last_name, b.company, b.address,
            b.city, b.state_name, b.country, b.postal_code], 'updated', 'unchanged') AS merge_action
    FROM customers a JOIN later_customers b USING (customer_id)
    UNION ALL SELECT *, 'retained' FROM customers ANTI JOIN later_customers USING (customer_id)
    UNION ALL SELECT *, 'inserted' FROM added_customers
)
SELECT customer_id, customer_key,
    first_name, last_name, company, address, city, state_name, country, postal_code, merge_action
FROM merged
