SELECT invoice_line_id, quantity, unit_price, amount::DECIMAL(10, 2) AS total_amount,
    sale_date, sale_year, sale_quarter, sale_month, sale_day,
    customer_id, customer_first_name, customer_last_name, city, country,
    track_name, composer, album_title, genre_name, media_type_name, artist_name,
    employee_first_name, employee_last_name
FROM sales
WHERE album_id IS NOT NULL
