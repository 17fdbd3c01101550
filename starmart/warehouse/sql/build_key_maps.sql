SELECT 'artist' AS dimension_name, artist_id::VARCHAR AS natural_key, artist_key AS surrogate_key
FROM artists
UNION ALL SELECT 'album', album_id::VARCHAR, album_key FROM albums
UNION ALL SELECT 'genre', genre_id::VARCHAR, genre_key FROM genres
UNION ALL SELECT 'media_type', media_type_id::VARCHAR, media_type_key FROM media_types
UNION ALL SELECT 'track', track_id::VARCHAR, track_key FROM tracks
UNION ALL SELECT 'employee', employee_id::VARCHAR, employee_key FROM employees
UNION ALL SELECT 'customer', customer_id::VARCHAR, customer_key FROM customers
UNION ALL SELECT 'date', sale_date::VARCHAR, date_key FROM invoice_days
