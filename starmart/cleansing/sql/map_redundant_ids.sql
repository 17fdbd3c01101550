WITH contents AS (
    SELECT 'artist' AS table_name, artist_id AS old_id, json_array(artist_name) AS content
    FROM artists
    UNION ALL SELECT 'album', album_id, json_array(album_title, artist_id) FROM albums
    UNION ALL SELECT 'genre', genre_id, json_array(genre_name) FROM genres
    UNION ALL SELECT 'media_type', media_type_id, json_array(media_type_name) FROM media_types
    UNION ALL SELECT 'playlist', playlist_id, json_array(playlist_name) FROM playlists
    UNION ALL
    SELECT 'track', track_id, json_array(
        track_name, album_id, media_type_id, genre_id, composer, duration_ms, size_bytes, unit_price
    ) FROM tracks
    UNION ALL
    SELECT 'employee', employee_id, json_array(
        last_name, first_name, job_title, reports_to, birth_date, hire_date,
        address, city, state_name, country, postal_code, phone, fax, email
    ) FROM employees
    UNION ALL
    SELECT 'store_customer', customer_id, json_array(
        first_name, last_name, company,
        address, city, state_name, country, postal_code, phone, fax, email, support_rep_id
    ) FROM customers
    UNION ALL
    SELECT 'invoice', invoice_id, json_array(
        customer_id, invoice_date, billing_address, billing_city, billing_state, billing_country,
        billing_postal_code, total
    ) FROM invoices
    UNION ALL
    SELECT 'invoice_line', invoice_line_id, json_array(invoice_id, track_id, unit_price, quantity)
    FROM lines
)
SELECT table_name, old_id, min(old_id) OVER alike AS kept_id, count(*) OVER alike AS group_size
FROM contents
WINDOW alike AS (PARTITION BY table_name, content)
QUALIFY old_id != kept_id
