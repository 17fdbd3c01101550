-- Each table's least row per id, with the surrogate key that a first load gives it.
WITH artists AS (
    SELECT *, row_number() OVER (ORDER BY artist_id) AS artist_key
    FROM (SELECT DISTINCT ON (artist_id) * FROM artist ORDER BY ALL)
), albums AS (
    SELECT *, row_number() OVER (ORDER BY album_id) AS album_key
    FROM (SELECT DISTINCT ON (album_id) * FROM album ORDER BY ALL)
), genres AS (
    SELECT *, row_number() OVER (ORDER BY genre_id) AS genre_key
    FROM (SELECT DISTINCT ON (genre_id) * FROM genre ORDER BY ALL)
), media_types AS (
    SELECT *, row_number() OVER (ORDER BY media_type_id) AS media_type_key
    FROM (SELECT DISTINCT ON (media_type_id) * FROM media_type ORDER BY ALL)
), tracks AS (
    SELECT *, row_number() OVER (ORDER BY track_id) AS track_key
    FROM (SELECT DISTINCT ON (track_id) * FROM track ORDER BY ALL)
), employees AS (
    SELECT *, row_number() OVER (ORDER BY employee_id) AS employee_key
    FROM (SELECT DISTINCT ON (employee_id) * FROM employee ORDER BY ALL)
), customers AS (
    SELECT *, row_number() OVER (ORDER BY customer_id) AS customer_key
    FROM (SELECT DISTINCT ON (customer_id) * FROM store_customer ORDER BY ALL)
), invoices AS (
    SELECT DISTINCT ON (invoice_id) * FROM invoice ORDER BY ALL
), lines AS (
    SELECT DISTINCT * FROM invoice_line
), playlists AS (
    SELECT DISTINCT ON (playlist_id) * FROM playlist ORDER BY ALL
), invoice_days AS (
    SELECT sale_date, row_number() OVER (ORDER BY sale_date) AS date_key
    FROM (SELECT DISTINCT invoice_date::DATE AS sale_date FROM invoices)
    WHERE sale_date IS NOT NULL
),

-- The later customer extract, and its new ids with the keys that a second load gives them.
later_customers AS (
    SELECT DISTINCT ON (customer_id) * FROM store_customer_next ORDER BY ALL
), added_customers AS (
    SELECT *,
        (SELECT count(*) FROM customers) + row_number() OVER (ORDER BY customer_id) AS customer_key
    FROM later_customers ANTI JOIN customers USING (customer_id)
),

-- Every line whose track, invoice and customer exist, with all that it reaches.
sales AS (
    SELECT l.*, l.quantity * l.unit_price AS amount,
        d.date_key, d.sale_date,
        year(d.sale_date)::INT AS sale_year, quarter(d.sale_date)::INT AS sale_quarter,
        month(d.sale_date)::INT AS sale_month, day(d.sale_date)::INT AS sale_day,
        c.customer_id, c.customer_key, c.city, c.country,
        c.first_name AS customer_first_name, c.last_name AS customer_last_name,
        e.employee_id, e.employee_key,
        e.first_name AS employee_first_name, e.last_name AS employee_last_name,
        t.track_key, t.track_name, t.composer, t.genre_id,
        al.album_id, al.album_key, al.album_title, ar.artist_id, ar.artist_name,
        g.genre_key, g.genre_name, m.media_type_key, m.media_type_name
    FROM lines l
    JOIN invoices i ON i.invoice_id = l.invoice_id
    JOIN customers c ON c.customer_id = i.customer_id
    JOIN tracks t ON t.track_id = l.track_id
    LEFT JOIN invoice_days d ON d.sale_date = i.invoice_date::DATE
    LEFT JOIN employees e ON e.employee_id = c.support_rep_id
    LEFT JOIN albums al ON al.album_id = t.album_id
    LEFT JOIN artists ar ON ar.artist_id = al.artist_id
    LEFT JOIN genres g ON g.genre_id = t.genre_id
    LEFT JOIN media_types m ON m.media_type_id = t.media_type_id
), cube_sales AS (
    SELECT * FROM sales
    WHERE sale_date IS NOT NULL AND genre_name IS NOT NULL
        AND media_type_name IS NOT NULL AND artist_name IS NOT NULL
), unnumbered_fact AS (
    SELECT invoice_line_id, date_key, customer_key, track_key, album_key, genre_key,
        media_type_key, employee_key, quantity, unit_price, amount::DECIMAL(10, 2) AS total_amount
    FROM sales
), warehouse_sizes AS (
    SELECT 'dim_artist' AS table_name, count(*) AS size FROM artists
    UNION ALL SELECT 'dim_album', count(*) FROM albums
    UNION ALL SELECT 'dim_genre', count(*) FROM genres
    UNION ALL SELECT 'dim_media_type', count(*) FROM media_types
    UNION ALL SELECT 'dim_track', count(*) FROM tracks
    UNION ALL SELECT 'dim_employee', count(*) FROM employees
    UNION ALL SELECT 'dim_customer', count(*) FROM customers
    UNION ALL SELECT 'dim_date', count(*) FROM invoice_days
    UNION ALL SELECT 'fact_sales', count(*) FROM sales
),

-- The rows that survive cleansing, before their text is edited.
kept_albums AS (
    SELECT * FROM albums WHERE artist_id IS NULL OR artist_id IN (SELECT artist_id FROM artist)
), kept_tracks AS (
    SELECT * FROM tracks
    WHERE (duration_ms <= 0 OR unit_price < 0) IS NOT TRUE
        AND (album_id IS NULL OR album_id IN (SELECT album_id FROM kept_albums))
        AND (genre_id IS NULL OR genre_id IN (SELECT genre_id FROM genre))
        AND (media_type_id IS NULL OR media_type_id IN (SELECT media_type_id FROM media_type))
), kept_customers AS (
    SELECT *,
        CASE WHEN trim(country, ' ') IN ('United States', 'US') THEN 'USA'
            WHEN trim(country, ' ') IN ('United Kingdom', 'GB') THEN 'UK'
            ELSE trim(country, ' ') END AS standard_country
    FROM customers
    WHERE support_rep_id IS NULL OR support_rep_id IN (SELECT employee_id FROM employee)
), kept_invoices AS (
    SELECT * FROM invoices
    WHERE (total < 0) IS NOT TRUE
        AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM kept_customers))
), kept_lines AS (
    SELECT * FROM lines
    WHERE (quantity <= 0 OR unit_price < 0) IS NOT TRUE
        AND (invoice_id IS NULL OR invoice_id IN (SELECT invoice_id FROM kept_invoices))
        AND (track_id IS NULL OR track_id IN (SELECT track_id FROM kept_tracks))
),

-- What the tables declare: per column its type, width, whether it is required, and its parent.
declared_columns AS (
    SELECT * FROM (VALUES
        ('artist', 1, 'artist_id', 'bigint', NULL, true, NULL),
        ('artist', 2, 'artist_name', 'string', 120, false, NULL),
        ('album', 1, 'album_id', 'bigint', NULL, true, NULL),
        ('album', 2, 'album_title', 'string', 160, true, NULL),
        ('album', 3, 'artist_id', 'bigint', NULL, true, 'artist'),
        ('genre', 1, 'genre_id', 'bigint', NULL, true, NULL),
        ('genre', 2, 'genre_name', 'string', 120, false, NULL),
        ('media_type', 1, 'media_type_id', 'bigint', NULL, true, NULL),
        ('media_type', 2, 'media_type_name', 'string', 120, false, NULL),
        ('track', 1, 'track_id', 'bigint', NULL, true, NULL),
        ('track', 2, 'track_name', 'string', 200, true, NULL),
        ('track', 3, 'album_id', 'bigint', NULL, false, 'album'),
        ('track', 4, 'media_type_id', 'bigint', NULL, true, 'media_type'),
        ('track', 5, 'genre_id', 'bigint', NULL, false, 'genre'),
        ('track', 6, 'composer', 'string', 220, false, NULL),
        ('track', 7, 'duration_ms', 'int', NULL, true, NULL),
        ('track', 8, 'size_bytes', 'int', NULL, false, NULL),
        ('track', 9, 'unit_price', 'decimal(10,2)', NULL, true, NULL),
        ('employee', 1, 'employee_id', 'bigint', NULL, true, NULL),
        ('employee', 2, 'last_name', 'string', 20, true, NULL),
        ('employee', 3, 'first_name', 'string', 20, true, NULL),
        ('employee', 4, 'job_title', 'string', 30, false, NULL),
        ('employee', 5, 'reports_to', 'bigint', NULL, false, 'employee'),
        ('employee', 6, 'birth_date', 'timestamp_ntz', NULL, false, NULL),
        ('employee', 7, 'hire_date', 'timestamp_ntz', NULL, false, NULL),
        ('employee', 8, 'address', 'string', 70, false, NULL),
        ('employee', 9, 'city', 'string', 40, false, NULL),
        ('employee', 10, 'state_name', 'string', 40, false, NULL),
        ('employee', 11, 'country', 'string', 40, false, NULL),
        ('employee', 12, 'postal_code', 'string', 10, false, NULL),
        ('employee', 13, 'phone', 'string', 24, false, NULL),
        ('employee', 14, 'fax', 'string', 24, false, NULL),
        ('employee', 15, 'email', 'string', 60, false, NULL),
        ('store_customer', 1, 'customer_id', 'bigint', NULL, true, NULL),
        ('store_customer', 2, 'first_name', 'string', 40, true, NULL),
        ('store_customer', 3, 'last_name', 'string', 20, true, NULL),
        ('store_customer', 4, 'company', 'string', 80, false, NULL),
        ('store_customer', 5, 'address', 'string', 70, false, NULL),
        ('store_customer', 6, 'city', 'string', 40, false, NULL),
        ('store_customer', 7, 'state_name', 'string', 40, false, NULL),
        ('store_customer', 8, 'country', 'string', 40, false, NULL),
        ('store_customer', 9, 'postal_code', 'string', 10, false, NULL),
        ('store_customer', 10, 'phone', 'string', 24, false, NULL),
        ('store_customer', 11, 'fax', 'string', 24, false, NULL),
        ('store_customer', 12, 'email', 'string', 60, true, NULL),
        ('store_customer', 13, 'support_rep_id', 'bigint', NULL, false, 'employee'),
        ('invoice', 1, 'invoice_id', 'bigint', NULL, true, NULL),
        ('invoice', 2, 'customer_id', 'bigint', NULL, true, 'store_customer'),
        ('invoice', 3, 'invoice_date', 'timestamp_ntz', NULL, true, NULL),
        ('invoice', 4, 'billing_address', 'string', 70, false, NULL),
        ('invoice', 5, 'billing_city', 'string', 40, false, NULL),
        ('invoice', 6, 'billing_state', 'string', 40, false, NULL),
        ('invoice', 7, 'billing_country', 'string', 40, false, NULL),
        ('invoice', 8, 'billing_postal_code', 'string', 10, false, NULL),
        ('invoice', 9, 'total', 'decimal(10,2)', NULL, true, NULL),
        ('invoice_line', 1, 'invoice_line_id', 'bigint', NULL, true, NULL),
        ('invoice_line', 2, 'invoice_id', 'bigint', NULL, true, 'invoice'),
        ('invoice_line', 3, 'track_id', 'bigint', NULL, true, 'track'),
        ('invoice_line', 4, 'unit_price', 'decimal(10,2)', NULL, true, NULL),
        ('invoice_line', 5, 'quantity', 'int', NULL, true, NULL),
        ('playlist', 1, 'playlist_id', 'bigint', NULL, true, NULL),
        ('playlist', 2, 'playlist_name', 'string', 120, false, NULL),
        ('playlist_track', 1, 'playlist_id', 'bigint', NULL, true, 'playlist'),
        ('playlist_track', 2, 'track_id', 'bigint', NULL, true, 'track')
    ) AS t(table_name, column_position, column_name, data_type, width, required, parent)
),

-- Every raw row of the eleven tables as JSON, and every cell of those rows as text.
raw_rows AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no
    FROM (
        SELECT 'playlist_track' AS table_name, playlist_id AS row_id, track_id AS second_id,
            to_json(t) AS content FROM playlist_track t
        UNION ALL SELECT 'artist', artist_id, NULL, to_json(t) FROM artist t
        UNION ALL SELECT 'album', album_id, NULL, to_json(t) FROM album t
        UNION ALL SELECT 'genre', genre_id, NULL, to_json(t) FROM genre t
        UNION ALL SELECT 'media_type', media_type_id, NULL, to_json(t) FROM media_type t
        UNION ALL SELECT 'track', track_id, NULL, to_json(t) FROM track t
        UNION ALL SELECT 'employee', employee_id, NULL, to_json(t) FROM employee t
        UNION ALL SELECT 'store_customer', customer_id, NULL, to_json(t) FROM store_customer t
        UNION ALL SELECT 'invoice', invoice_id, NULL, to_json(t) FROM invoice t
        UNION ALL SELECT 'invoice_line', invoice_line_id, NULL, to_json(t) FROM invoice_line t
        UNION ALL SELECT 'playlist', playlist_id, NULL, to_json(t) FROM playlist t
    )
), raw_cells AS (
    SELECT * EXCLUDE (content), json_extract_string(content, '$.' || column_name) AS cell
    FROM raw_rows JOIN declared_columns USING (table_name)
), column_statistics AS (
    SELECT table_name, column_name, count(row_no) AS row_count,
        count(row_no) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
        CASE WHEN d.data_type = 'string' THEN coalesce(sum(length(cell)), 0)::BIGINT END
            AS text_length
    FROM declared_columns d LEFT JOIN raw_cells USING (table_name, column_name)
    GROUP BY table_name, column_name, d.data_type
), broken_links AS (
    SELECT * FROM raw_cells c
    WHERE parent IS NOT NULL AND cell IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM raw_rows p WHERE p.table_name = c.parent AND p.row_id::VARCHAR = c.cell
    )
)
