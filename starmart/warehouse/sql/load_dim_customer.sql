SELECT customer_id, customer_key, load_run,
    first_name, last_name, company, address, city, state_name, country, postal_code
FROM (SELECT *, 1 AS load_run FROM customers UNION ALL SELECT *, 2 FROM added_customers)
