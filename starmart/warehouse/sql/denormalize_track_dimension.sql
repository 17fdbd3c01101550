SELECT track_id, track_key, track_name, composer, duration_ms, size_bytes, genre_key,
    media_type_key, album_key, album_id, album_title, artist_key, artist_id, artist_name
FROM tracks
JOIN albums USING (album_id)
JOIN artists USING (artist_id)
LEFT JOIN genres USING (genre_id)
LEFT JOIN media_types USING (media_type_id)
