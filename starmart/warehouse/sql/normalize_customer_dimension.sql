SELECT customer_id, customer_key, first_name, last_name, company, address, postal_code,
    dense_rank() OVER (ORDER BY city NULLS FIRST, state_name NULLS FIRST, country NULLS FIRST)
        AS geography_id,
    city, state_name, country
FROM customers
