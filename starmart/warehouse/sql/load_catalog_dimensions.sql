SELECT 'artist' AS dimension_name, artist_key AS surrogate_key, artist_id AS source_id,
    artist_name AS label
FROM artists
UNION ALL SELECT 'album', album_key, album_id, album_title FROM albums
UNION ALL SELECT 'genre', genre_key, genre_id, genre_name FROM genres
UNION ALL SELECT 'media_type', media_type_key, media_type_id, media_type_name FROM media_types
