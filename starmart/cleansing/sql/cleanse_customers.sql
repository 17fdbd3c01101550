SELECT customer_id,
    trim(coalesce(first_name, 'Unknown'), ' ') AS first_name,
    trim(coalesce(last_name, 'Unknown'), ' ') AS last_name,
    trim(company, ' ') AS company, trim(address, ' ') AS address, trim(city, ' ') AS city,
    trim(state_name, ' ') AS state_name, standard_country AS country, postal_code,
    trim(phone, ' ') AS phone, trim(fax, ' ') AS fax,
    trim(coalesce(email, 'Unknown'), ' ') AS email, support_rep_id
FROM kept_customers
