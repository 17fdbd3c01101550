WITH survivors AS (
    SELECT 'artist' AS table_name, false AS edited FROM artists
    UNION ALL SELECT 'genre', false FROM genres
    UNION ALL SELECT 'media_type', false FROM media_types
    UNION ALL SELECT 'playlist', false FROM playlists
    UNION ALL SELECT 'invoice', false FROM kept_invoices
    UNION ALL SELECT 'invoice_line', false FROM kept_lines
    UNION ALL SELECT 'album', album_title IS NULL FROM kept_albums
    UNION ALL
    SELECT 'track',
        track_name IS NULL OR list_bool_or([v != trim(v, ' ') FOR v IN [track_name, composer]])
    FROM kept_tracks
    UNION ALL
    SELECT 'employee', first_name IS NULL OR last_name IS NULL OR list_bool_or([
        v != trim(v, ' ') FOR v IN
        [last_name, first_name, job_title, address, city, state_name, country, phone, fax, email]
    ])
    FROM employees
    UNION ALL
    SELECT 'store_customer', first_name IS NULL OR last_name IS NULL OR email IS NULL
        OR country != standard_country OR list_bool_or([
            v != trim(v, ' ') FOR v IN
            [first_name, last_name, company, address, city, state_name, phone, fax, email]
        ])
    FROM kept_customers
    UNION ALL
    SELECT 'playlist_track', false FROM (SELECT DISTINCT * FROM playlist_track)
    SEMI JOIN playlists USING (playlist_id) SEMI JOIN kept_tracks USING (track_id)
), out_of_range AS (
    SELECT 'track' AS table_name FROM tracks WHERE duration_ms <= 0 OR unit_price < 0
    UNION ALL SELECT 'invoice' FROM invoices WHERE total < 0
    UNION ALL SELECT 'invoice_line' FROM lines WHERE quantity <= 0 OR unit_price < 0
), counts AS (
    SELECT table_name,
        (SELECT count(*) FROM raw_rows r WHERE r.table_name = d.table_name) AS rows_in,
        (SELECT count(DISTINCT (row_id, second_id)) FROM raw_rows r
            WHERE r.table_name = d.table_name) AS key_count,
        (SELECT count(*) FROM out_of_range o WHERE o.table_name = d.table_name) AS range_removed,
        (SELECT count(*) FROM survivors s WHERE s.table_name = d.table_name) AS rows_out,
        (SELECT count(*) FROM survivors s WHERE s.table_name = d.table_name AND edited)
            AS rows_edited
    FROM declared_columns d WHERE column_position = 1
)
SELECT table_name, rows_in, rows_in - key_count AS repeats_removed, range_removed,
    key_count - range_removed - rows_out AS orphans_removed, rows_out, rows_edited
FROM counts
