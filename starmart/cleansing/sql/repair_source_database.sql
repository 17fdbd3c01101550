WITH merges AS (
    SELECT *, min(old_id) OVER (PARTITION BY table_name, label) AS kept_id
    FROM (
        SELECT 'artist' AS table_name, artist_id AS old_id, artist_name AS label FROM artists
        UNION ALL SELECT 'genre', genre_id, genre_name FROM genres
        UNION ALL SELECT 'media_type', media_type_id, media_type_name FROM media_types
        UNION ALL SELECT 'playlist', playlist_id, playlist_name FROM playlists
    )
), changed AS (
    SELECT c.table_name FROM raw_cells c
    JOIN merges m ON m.table_name = c.parent AND m.old_id::VARCHAR = c.cell
    WHERE old_id != kept_id GROUP BY c.table_name, row_no
    UNION ALL SELECT 'invoice' FROM invoice WHERE invoice_date > TIMESTAMP '2025-01-01'
), repaired AS (
    SELECT table_name FROM merges WHERE old_id = kept_id
    UNION ALL SELECT table_name FROM raw_rows WHERE table_name IN ('album', 'track', 'invoice')
    UNION ALL
    SELECT 'playlist_track' FROM playlist_track
    LEFT JOIN merges ON table_name = 'playlist' AND old_id = playlist_id
    GROUP BY coalesce(kept_id, playlist_id), track_id
)
SELECT table_name,
    (SELECT count(*) FROM raw_rows r WHERE r.table_name = d.table_name) AS rows_in,
    (SELECT count(*) FROM repaired r WHERE r.table_name = d.table_name) AS rows_out,
    (SELECT count(*) FROM changed c WHERE c.table_name = d.table_name) AS rows_changed
FROM declared_columns d
WHERE column_position = 1 AND table_name NOT IN ('employee', 'store_customer', 'invoice_line')
